"""Python functions over rows whose ids stay whole."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_rows(rows: DataFrame, run: Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]], form: str, key: str = "doc_id") -> DataFrame:
    """``mapInPandas`` to ``key`` (long) and the columns of ``form``.

    ``run`` sees ``key`` as text, since pandas rounds large whole numbers that
    stand beside a null.
    """
    done = rows.withColumn(key, F.col(key).cast("string")).mapInPandas(run, f"{key} string, {form}")
    return done.withColumn(key, F.col(key).cast("long"))
