"""Transit GPS analytics on Spark.

Loads raw bus GPS feeds, cleans them, learns each line's route, terminals and
speed profile, tracks vehicle state in batch or on a stream, and predicts and
scores arrival times and positions for a whole fleet.  Every job is a
DataFrame -> DataFrame function so that Catalyst plans the whole pipeline.
"""

from fleetlens.config import Params

__all__ = ["Params"]
