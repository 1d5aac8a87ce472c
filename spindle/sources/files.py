"""Tables and landed topic messages stored as Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spindle.schemas import MESSAGE_SCHEMA


# Landed files have many small row groups, so that several tasks can read the one file of a micro-batch.
_LANDED_BLOCK_BYTES = 8 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, key: str | None = None, min_partitions: int | None = None) -> DataFrame:
    """Spread the rows over at least ``min_partitions`` tasks when the scan yields fewer.

    A scan splits only at Parquet row groups, so a table stored as a few
    large row groups would run every following narrow step (JSON parsing,
    grading) in a handful of tasks. A large table stored as many files
    already has enough splits and is returned unchanged, with no shuffle.
    Rows are hashed on ``key`` (a unique or near-unique column, so no task
    gets a hot share); without a key they are dealt round-robin, which
    costs a local sort for deterministic retries.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | None = None,
    spread_on: str | None = None,
) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``.

    ``spread_on`` names a near-unique column of a fact table; the table is then
    spread over the session's parallelism when its scan has too few splits.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(table_path(folder, name))
    return spread(df, spread_on) if spread_on else df


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A folder that a job may or may not have written yet; no rows in the latter case."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def message_file_stream(
    spark: SparkSession,
    folder: str,
    name_glob: str = "*.parquet",
    schema: StructType = MESSAGE_SCHEMA,
    max_files_per_trigger: int | None = None,
    fail_on_loss: bool = True,
) -> DataFrame:
    """Stream landed topic messages from Parquet files in ``folder``.

    New files are picked up in modification-time order; the checkpoint of the
    query that reads the stream records which files were processed, so a
    restart resumes after them. ``max_files_per_trigger`` bounds the intake of
    one micro-batch. Unless ``fail_on_loss``, files that vanish before they are
    read are skipped.
    """
    reader = spark.readStream.format("parquet").schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not fail_on_loss:
        reader = reader.option("ignoreMissingFiles", "true")
    return reader.load(folder)


def land_messages(messages: DataFrame, landing: str, max_rows: int) -> None:
    """Add messages to a landing folder as files of at most ``max_rows``, to be read in the order of ``seq``.

    A stream takes whole files, oldest first. With one file per trigger these
    files bound its micro-batches, and their times follow ``seq``.
    """
    context = messages.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(landing)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    before = {s.getPath().getName() for s in files.listStatus(folder)} if files.exists(folder) else set()
    # Ranges come out uneven; somewhat smaller ones seldom leave a rest for a file, and so a micro-batch, of its own.
    rows = messages.count()
    ranges = 1 if rows <= max_rows else 1 + rows * 5 // (max_rows * 4)
    ranged = messages.repartitionByRange(ranges, "seq").sortWithinPartitions("seq")
    writer = ranged.write.mode("append").option("maxRecordsPerFile", max_rows)
    writer.option("parquet.block.size", _LANDED_BLOCK_BYTES).parquet(landing)
    added = [s for s in files.listStatus(folder) if s.getPath().getName() not in before and s.getPath().getName().endswith(".parquet")]
    # Names hold the range and the file's number in it.
    last = max((s.getModificationTime() for s in added), default=0)
    for place, status in enumerate(sorted(added, key=lambda s: s.getPath().getName())):
        files.setTimes(status.getPath(), last + place, -1)
