"""A copy of the maintenance log laid out for lookups, kept up to date with it.

The log lies in the order in which it was written, so a lookup by machine,
time or level would read all of it. The copy has a folder per event date and
level, and its files are sorted by machine and time.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from spindle.operators.log_table import MAX_ROWS_PER_FILE
from spindle.schemas import LOG_SCHEMA
from spindle.session import checkpoint_root
from spindle.sources.files import read_written

_LAYOUT = StructType([*LOG_SCHEMA, StructField("event_date", DateType()), StructField("level", StringType())])
_MANIFEST = "part string, file string, path string"


class LookupLog:
    """The copy of the log at ``source``, under the shared work folder.

    ``refresh`` copies the files that were added to the log since the last
    time. A copy of files that have changed or gone is left out and made anew.
    Nothing counts as copied before the manifest says so.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self.root = f"{checkpoint_root(spark).rstrip('/')}/lookup-log-{hashlib.sha256(source.encode()).hexdigest()[:16]}"

    def refresh(self) -> DataFrame:
        """Bring the copy up to date and return it, with the folders' ``event_date`` and ``level``."""
        state = F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))
        files = self.spark.read.schema(LOG_SCHEMA).parquet(self.source).select(state.alias("file"), F.col("_metadata.file_path").alias("path"))
        present = {r.file: r.path for r in files.distinct().collect()}  # one row per file of the log
        empty = self.spark.createDataFrame([], _MANIFEST)
        copied: dict[str, set[str]] = {}
        for row in read_written(self.spark, f"{self.root}/manifest", empty.schema).collect():
            copied.setdefault(row.part, set()).add(row.file)
        parts = [part for part, of in copied.items() if of <= present.keys()]
        missing = present.keys() - set().union(*(copied[p] for p in parts))
        if missing:
            parts.append(self._copy({f: present[f] for f in missing}))
        if not parts:
            return self.spark.createDataFrame([], _LAYOUT)
        rows = [self.spark.read.schema(_LAYOUT).parquet(f"{self.root}/{part}") for part in parts]
        return rows[0] if len(rows) == 1 else _union(rows)

    def _copy(self, files: dict[str, str]) -> str:
        part = f"part-{uuid.uuid4().hex[:12]}"
        log = self.spark.read.schema(LOG_SCHEMA).parquet(*files.values())
        placed = log.withColumn("event_date", F.to_date("timestamp")).withColumn("level", F.col("anomaly_level"))
        keys = ["event_date", "level", "machine_id", "timestamp"]
        writer = placed.repartitionByRange(*keys).sortWithinPartitions(*keys).write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        writer.partitionBy("event_date", "level").parquet(f"{self.root}/{part}")
        manifest = [(part, file, path) for file, path in files.items()]
        self.spark.createDataFrame(manifest, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        return part


def _union(rows: list[DataFrame]) -> DataFrame:
    """Union in pairs, so that many parts don't make a deep plan."""
    while len(rows) > 1:
        rows = [a.unionByName(b) for a, b in zip(rows[::2], rows[1::2])] + rows[len(rows) // 2 * 2 :]
    return rows[0]
