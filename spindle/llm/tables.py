"""Helpers shared by the operators: stored intermediates and columns made in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.session import work_dir

# Bits of a membership filter: 16 MB, whatever the number of keys.
_FILTER_BITS = 1 << 27
# Rows of a few numbers that are worth a task of their own.
_TASK_ROWS = 1 << 15
# A group with more than one in so many of all rows is joined without a shuffle.
_LARGE_GROUP_SHARE = 1000

# Folders that ``stored`` made, while the DataFrames that read them are in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back, cutting its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame | None) -> None:
    """Delete the files of tables that ``stored`` returned and that nothing reads any more.

    Long jobs would otherwise keep every step on disk. Other DataFrames,
    derived ones included, are left alone.
    """
    for table in tables:
        path = _folders.pop(table, None) if table is not None else None
        if path:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``rows`` with one row per group, whatever the size of the largest group.

    ``size`` names the column of ``groups`` that counts a group's rows; it is
    not returned. The few groups that hold over a thousandth of all rows are
    broadcast, so no task receives a whole one; the others are joined by key.
    NULL is a key like any other. ``groups`` is read several times.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * _LARGE_GROUP_SHARE > total
    found = groups.withColumnRenamed(key, "__key")
    large = F.broadcast(found.where(is_large).withColumn("__large", F.lit(True)))
    same = F.col(key).eqNullSafe(F.col("__key"))
    first = rows.join(large, same, "left")
    in_large = first.where("__large").drop("__key", "__large", size)
    others = first.where("__large is null").select(*rows.columns)
    return in_large.unionByName(others.join(found.where(~is_large), same, "left").drop("__key", size))


def merged(df: DataFrame, rows: int) -> DataFrame:
    """Merge the partitions of a DataFrame of about ``rows`` narrow rows into as few tasks as they are worth.

    Adaptive execution does so too, but not where a session turns it off, and
    jobs of many small steps would then spend their time on empty tasks.
    Never makes more partitions, so it changes nothing for large data.
    """
    return df.coalesce(1 + rows // _TASK_ROWS)


def add_columns(df: DataFrame, column: str, fields: str, make: Callable[[pa.Array], Iterator[list[pa.Array]]]) -> DataFrame:
    """Add columns computed from ``column`` in Arrow batches, keeping all others.

    ``make`` gets a batch's column and yields arrays (one per field of the
    DDL string ``fields``) for consecutive runs of rows that cover the batch.
    New columns take the place of old ones with the same names.
    """
    new = T.StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    source = "__source"
    kept = [c for c in df.columns if c.lower() not in names]
    data = df.select(*(df[f"`{c}`"] for c in kept), df[f"`{column}`"].alias(source))

    def run(batches):
        for batch in batches:
            first = 0
            for arrays in make(batch.column(source)):
                part = batch.slice(first, len(arrays[0]))
                first += len(part)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], [*kept, *new.names])

    return data.mapInArrow(run, T.StructType([*(df.schema[c] for c in kept), *new]))


def membership_filter(df: DataFrame, column: str) -> Callable[[np.ndarray], np.ndarray]:
    """A fixed-size bitmap of a BIGINT column's values, as a test for arrays of values.

    It is true for every value of the column and for some others, so rows it
    turns away need no join. With far more values than bits it lets all pass.
    """
    # Spark numbers a bitmap's values from 1.
    bit = F.pmod(F.col(column), F.lit(_FILTER_BITS)) + 1
    rows = (
        df.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        .collect()
    )
    bits = np.zeros(_FILTER_BITS // 8, np.uint8)
    for bucket, found in rows:
        bits[(bucket - 1) * len(found) : bucket * len(found)] = np.frombuffer(found, np.uint8)
    shared = df.sparkSession.sparkContext.broadcast(bits)

    def test(values: np.ndarray) -> np.ndarray:
        places = values.astype(np.int64) & (_FILTER_BITS - 1)
        return (shared.value[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1

    return test


def split_rows(df: DataFrame, column: str, test: Callable[[np.ndarray], np.ndarray]) -> tuple[DataFrame, DataFrame]:
    """Rows whose BIGINT ``column`` passes a membership filter, and the others.

    Only the first need a join; the others keep their partitions.
    """
    name = "__passes"
    marked = add_columns(df, column, f"{name} boolean", lambda keys: iter([[pa.array(test(keys.to_numpy()))]]))
    return marked.where(name).drop(name), marked.where(f"not {name}").drop(name)
