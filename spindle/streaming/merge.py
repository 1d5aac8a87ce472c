"""Keyed tables kept up to date from a stream by merging each micro-batch.

A streaming aggregation in update mode emits, per micro-batch, the current
aggregate row of every key that changed. ``KeyedMergeSink`` merges those rows
into a table stored as versions (``<root>/version=<batch id>``): version b is
version b' (the latest before b) with the batch's keys replaced or inserted.
A batch replayed after a crash rebuilds the same version from the same
inputs, so the table stays exact. Readers take the latest version.

Each merge rewrites the table, so this suits tables bounded by the number of
keys that stay small (one row per machine). Additive measures over a growing
key space (hourly counts) are better kept as per-batch partials
(``writer.PartialAggregateSink``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException


def _versions_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("version", LongType(), True)])


def latest_version(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> int | None:
    """The highest version number in ``root`` (below ``before`` when given), or None."""
    try:
        versions = spark.read.schema(_versions_schema(schema)).parquet(root)
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.filter(F.col("version") < before)
    return versions.agg(F.max("version")).first()[0]


def read_merged(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current table: its latest version."""
    version = latest_version(spark, root, schema)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/version={version}")


class KeyedMergeSink:
    """``foreachBatch`` sink: upsert a micro-batch's rows by ``keys`` into a versioned table.

    Keys compare null-safely, so a NULL key is one key. The batch must hold at
    most one row per key (an aggregate's update output does).
    """

    def __init__(self, root: str, keys: Sequence[str], schema: StructType):
        self.root = root
        self.keys = list(keys)
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = batch.select(*self.schema.fieldNames())
        current = self._previous(spark, batch_id)
        if current is None:
            merged = updates
        else:
            changed = updates.select(*[F.col(k).alias(f"_u_{k}") for k in self.keys])
            cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_u_{k}")) for k in self.keys])
            merged = current.join(changed, cond, "left_anti").unionByName(updates)
        merged.write.mode("overwrite").parquet(f"{self.root}/version={batch_id}")

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        return previous_version(spark, self.root, self.schema, batch_id)


def previous_version(spark: SparkSession, root: str, schema: StructType, batch_id: int) -> DataFrame | None:
    """The table version before ``batch_id``: usually ``batch_id - 1``, read directly.

    Spark commits batch b-1 before it runs batch b, so that folder, when
    present, is complete. It is absent when batch b-1 was empty (nothing was
    written); only then are the version folders scanned.
    """
    reader = spark.read.schema(schema)
    try:
        return reader.parquet(f"{root}/version={batch_id - 1}")
    except AnalysisException:
        previous = latest_version(spark, root, schema, before=batch_id)
        return None if previous is None else reader.parquet(f"{root}/version={previous}")
