"""Reading the input tables of a data folder with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class FeedTables:
    """The raw inputs of one data set."""

    raw: DataFrame
    members: DataFrame
    allowlist: DataFrame
    queries: DataFrame
    answers: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeedTables":
        return cls(
            raw=read_table(spark, folder, "gps_raw"),
            members=read_table(spark, folder, "gps_members"),
            allowlist=read_table(spark, folder, "line_allowlist"),
            queries=read_table(spark, folder, "query_records"),
            answers=read_table(spark, folder, "answer_records"),
        )
