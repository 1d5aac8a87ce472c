"""Compressing vectors to short codes: each part of a vector becomes its nearest codebook entry.

All arithmetic is on integers, so codes and errors are the same on every
machine. The nearest entry is found with few exact distances (LAESA): the
distances of all parts to some fixed pivots are computed once and stored. In
each round the pivots' distances to the entries are known as well, and by the
triangle inequality a part is at least as far from an entry as their distances
to a pivot differ. Entries are tried in the order of this bound, until it
exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.tables import stored

# Fixed pivots of each part position.
PIVOTS = 4
# Integer components beyond this could overflow a squared distance.
_LARGEST = 1 << 24


@dataclass(frozen=True)
class Codebooks:
    """``entries[p, e]`` is entry ``e`` for part ``p``, in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def integer_vectors(vectors: DataFrame, vector_column: str, scale: int) -> DataFrame:
    """Replace vectors by arrays of floor(``scale`` * x); without those that are null or hold null or non-finite parts."""
    parts = F.col(vector_column).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False))).withColumn(vector_column, F.transform(parts, lambda x: F.floor(x * scale)))


def integer_matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of integer arrays, all of one length, as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(column) and len(values) % len(column):
        raise ValueError("vectors differ in length")
    if len(values) and np.abs(values).max() > _LARGEST:
        raise ValueError(f"components beyond {_LARGEST} after scaling")
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """For each part position, entries far away from each other: the first, then always the farthest from those chosen."""
    pivots = []
    for book in entries:
        away, chosen = np.full(len(book), np.inf), [0]
        while len(chosen) < min(count, len(book)):
            away = np.minimum(away, ((book - book[chosen[-1]]) ** 2).sum(1))
            chosen.append(int(away.argmax()))
        pivots.append(book[chosen])
    return np.array(pivots)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of each part, ties to the lower number, with its squared distance.

    ``to_pivots`` holds the parts' distances to the pivots. Also returns how many exact distances were computed.
    """
    rows = np.arange(len(parts))
    pivot_entry = np.sqrt(((pivots[:, None] - entries) ** 2).sum(2).astype(float))
    bounds = np.abs(to_pivots[:, :1] - pivot_entry[0])
    for pivot in range(1, len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, pivot, None] - pivot_entry[pivot]), out=bounds)
    # Rounding must never make a bound too large.
    bounds = np.square(np.maximum(bounds - 1e-6, 0.0))
    order = bounds.argsort(1)
    best, code = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    evaluated = 0
    for entry in order.T:
        rows = rows[bounds[rows, entry[rows]] <= best[rows]]
        if not len(rows):
            break
        tried = entry[rows]
        away = ((parts[rows] - entries[tried]) ** 2).sum(1)
        evaluated += len(rows)
        better = (away < best[rows]) | ((away == best[rows]) & (tried < code[rows]))
        best[rows[better]], code[rows[better]] = away[better], tried[better]
    return code, best, evaluated


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks on all vectors and encode each with them.

    Components become floor(``scale`` * x), vectors are cut into ``parts``
    equal parts. The codebooks start as the parts of the vectors with the
    ``entries`` smallest ids. Each round moves every entry to the rounded-down
    mean of the parts nearest to it; entries without parts stay.

    Returns the other columns with ``code`` (one byte per part) and ``error``
    (squared distance between vector and code), and the codebooks. Columns of
    these names are replaced. Vectors that are null or hold null or non-finite
    components are left out. With fewer vectors than entries each is an entry.
    Vectors must be of one length, which ``parts`` divides.
    """
    spark = vectors.sparkSession
    others = [c for c in vectors.columns if c not in (vector_column, "code", "error")]
    usable = integer_vectors(vectors, vector_column, scale)
    first = usable.select(id_column, vector_column).orderBy(id_column, vector_column).limit(entries).collect()
    if not first:
        books = Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
        return usable.select(*others, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), books
    start = integer_matrix(pa.array([r[1] for r in first], pa.list_(pa.int64())))
    if start.shape[1] % parts:
        raise ValueError(f"{parts} parts don't divide vectors of {start.shape[1]} components")
    books = start.reshape(len(start), parts, -1).swapaxes(0, 1)
    pivots = choose_pivots(books)

    def measure(batches):
        """Add the distances of each vector's parts to the pivots."""
        for batch in batches:
            rows = integer_matrix(batch.column(vector_column)).reshape(len(batch), parts, 1, -1)
            away = np.sqrt(((rows - pivots) ** 2).sum(3).astype(float)).reshape(-1)
            bounds = np.arange(len(batch) + 1, dtype=np.int32) * (parts * pivots.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(bounds), pa.array(away))], [*batch.schema.names, "__away"])

    kept = usable.select(*others, vector_column)
    measured = stored(kept.mapInArrow(measure, kept.withColumn("__away", F.array(F.lit(0.0))).schema), "parts")

    def codes_of(batch: pa.RecordBatch, books: np.ndarray):
        """Per part position: the parts, their codes and squared distances."""
        rows = integer_matrix(batch.column(vector_column)).reshape(len(batch), parts, -1)
        away = batch.column("__away").flatten().to_numpy().reshape(len(batch), parts, -1)
        for p in range(parts):
            yield rows[:, p], *nearest_entries(rows[:, p], away[:, p], books[p], pivots[p])[:2]

    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(books)

        def add_up(batches):
            """A task's sum and number of the parts that belong to each entry."""
            sums, counts = np.zeros(shared.value.shape, np.int64), np.zeros(shared.value.shape[:2], np.int64)
            for batch in batches:
                for p, (rows, code, _) in enumerate(codes_of(batch, shared.value)):
                    np.add.at(sums[p], code, rows)
                    counts[p] += np.bincount(code, minlength=counts.shape[1])
            values = [np.arange(sums.size), sums.ravel(), np.repeat(counts.ravel(), sums.shape[2])]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["place", "total", "rows"])

        partial = measured.select(vector_column, "__away").mapInArrow(add_up, "place long, total long, rows long")
        # One row per component of the codebooks, whatever the number of vectors.
        summed = partial.where("rows > 0").groupBy("place").agg(F.sum("total"), F.sum("rows")).collect()
        moved = books.copy().ravel()
        for place, total, rows in summed:
            moved[place] = total // rows
        books = moved.reshape(books.shape)
    shared_books = spark.sparkContext.broadcast(books)

    def encode(batches):
        for batch in batches:
            found = [(code, away) for _, code, away in codes_of(batch, shared_books.value)]
            codes = np.column_stack([code for code, _ in found]).astype(np.uint8) if len(batch) else np.zeros((0, parts), np.uint8)
            error = sum(away for _, away in found)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error, pa.int64())],
                [*others, "code", "error"],
            )

    schema = kept.select(*others, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return measured.mapInArrow(encode, schema), Codebooks(books, scale)


def restore_vectors(encoded: DataFrame, codebooks: Codebooks, vector_column: str = "embedding") -> DataFrame:
    """Replace ``code`` by the vector it stands for."""
    entries, scale = codebooks.entries, codebooks.scale
    others = [c for c in encoded.columns if c not in ("code", vector_column)]

    def restore(batches):
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), -1)
            rows = entries[np.arange(codes.shape[1]), codes].reshape(len(batch), -1) / scale
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(list(rows), pa.list_(pa.float64()))], [*others, vector_column])

    return encoded.mapInArrow(restore, encoded.select(*others, F.array(F.lit(0.0)).alias(vector_column)).schema)
