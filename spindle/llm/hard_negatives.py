"""Hard negatives for contrastive training: rows of another label that are nearly as near as a positive.

An anchor's positives are the rows of its own label with the largest inner
products. A hard negative has another label and a score within a window below
that of a positive. Anchors are compared with all rows, block by block. A
block's anchors form a minimum spanning tree: a row's score at an anchor
differs from that at the parent anchor by at most the length of the edge times
the norm of the row. These bounds tell which rows can matter at the next
anchor, and only those are scored again.

All arithmetic is on integers, so ties are real ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.tables import discard, stored
from spindle.llm.vector_codes import integer_matrix, integer_vectors

# Anchors that share a spanning tree, and rows that they are compared with at once.
ANCHOR_BLOCK = 2048
ROW_BLOCK = 8192

_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive", pa.int32()), ("score", pa.int64()), ("id", pa.int64())])


@dataclass(frozen=True)
class Window:
    """Negatives score between ``low`` and ``high`` percent of the positive."""

    low: int = 50
    high: int = 95


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: an order in which parents come first, each vector's parent (-1 at the root) and edge length."""
    rows = vectors.astype(float)
    squares = (rows**2).sum(1)
    away, parent = np.full(len(rows), np.inf), np.full(len(rows), -1)
    order, left = [0], np.ones(len(rows), bool)
    left[0] = False
    while len(order) < len(rows):
        last = order[-1]
        near = squares + squares[last] - 2 * (rows @ rows[last])
        closer = left & (near < away)
        away[closer], parent[closer] = near[closer], last
        order.append(int(np.where(left, away, np.inf).argmin()))
        left[order[-1]] = False
    lengths = np.zeros(len(rows))
    lengths[order[1:]] = np.sqrt(((rows[order[1:]] - rows[parent[order[1:]]]) ** 2).sum(1))
    return np.array(order), parent, lengths


class ScoreBounds:
    """Inner products of a block of rows with the anchors of a spanning tree, as far as they are known."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype(float)  # exact: integer_matrix bounds the components
        self.norms = np.sqrt((self.rows**2).sum(1))
        self.evaluated = 0

    def walk(self, anchors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each anchor with the lowest and highest score that every row can have there.

        ``rescore`` makes bounds exact; the anchor's children profit from it.
        """
        order, parents, lengths = spanning_tree(anchors)
        waiting = np.bincount(parents[order[1:]], minlength=len(anchors))
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for anchor in order.tolist():
            parent = int(parents[anchor])
            if parent < 0:
                low = self.rows @ anchors[anchor].astype(float)
                high = low.copy()
                self.evaluated += len(low)
            else:
                low, high = known[parent]
                change = lengths[anchor] * self.norms + 1e-3  # more than rounding can add up to
                low, high = low - change, high + change
                waiting[parent] -= 1
                if not waiting[parent]:
                    del known[parent]
            yield anchor, low, high
            if waiting[anchor]:
                known[anchor] = low, high

    def rescore(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, needed: np.ndarray) -> np.ndarray:
        """Score the rows marked as ``needed`` and return their places; if they are most rows, all get exact bounds."""
        places = np.flatnonzero(needed)
        scored = slice(None) if 2 * len(places) > len(needed) else places
        exact = self.rows[scored] @ anchor.astype(float)
        self.evaluated += len(exact)
        low[scored] = high[scored] = exact
        return places


def top_places(scores: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """Places of the highest scores, smaller ids first among equals."""
    if len(scores) > size:
        among = np.flatnonzero(scores >= np.partition(scores, -size)[-size])
        return among[np.lexsort((ids[among], -scores[among]))[:size]]
    return np.lexsort((ids, -scores))


def _table(found: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.Table:
    """Arrow rows of (anchor, positive's place, scores, ids)."""
    if not found:
        return _FOUND.empty_table()
    sizes = [len(f[2]) for f in found]
    columns = [np.repeat([f[0] for f in found], sizes), np.repeat([f[1] for f in found], sizes), *(np.concatenate([f[i] for f in found]) for i in (2, 3))]
    return pa.table([pa.array(c.astype(np.int64)).cast(t) for c, t in zip(columns, _FOUND.types)], schema=_FOUND)


def nearest_positives(anchors: pa.Table, rows: pa.Table, size: int) -> pa.Table:
    """The ``size`` best rows of each anchor's label within a block."""
    bounds, found = ScoreBounds(integer_matrix(rows["vector"].combine_chunks())), []
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    vectors = integer_matrix(anchors["vector"].combine_chunks())
    anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    for anchor, low, high in bounds.walk(vectors):
        needed = (labels == anchor_labels[anchor]) & (ids != anchor_ids[anchor])
        if needed.sum() > size:
            # As many rows score at least this, so a row that can't reach it is out.
            needed &= high >= np.partition(low[needed], -size)[-size]
        places = bounds.rescore(vectors[anchor], low, high, needed)
        best = places[top_places(low[places], ids[places], size)]
        found.append((anchor_ids[anchor], 0, low[best], ids[best]))
    return _table(found)


def window_negatives(anchors: pa.Table, rows: pa.Table, size: int, window: Window) -> pa.Table:
    """For each anchor and positive, the ``size`` best rows of other labels within the window, in a block."""
    bounds, found = ScoreBounds(integer_matrix(rows["vector"].combine_chunks())), []
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    vectors = integer_matrix(anchors["vector"].combine_chunks())
    anchor_ids, anchor_labels, positives = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["scores"].to_pylist()
    for anchor, low, high in bounds.walk(vectors):
        scores = [s for s in positives[anchor] if s * window.low <= s * window.high]  # a negative score has no window
        if not scores:
            continue
        needed = (high * 100 >= min(scores) * window.low) & (low * 100 <= max(scores) * window.high) & (labels != anchor_labels[anchor])
        places = bounds.rescore(vectors[anchor], low, high, needed)
        for place, score in enumerate(positives[anchor]):
            inside = places[(low[places] * 100 >= score * window.low) & (low[places] * 100 <= score * window.high)]
            best = inside[top_places(low[inside], ids[inside], size)]
            if len(best):
                found.append((anchor_ids[anchor], place, low[best], ids[best]))
    return _table(found)


def _compared(anchors: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], size: int) -> DataFrame:
    """Compare every block of anchors with every block of rows, then merge the best ``size`` of each anchor and positive.

    Returns ``anchor_id``, ``positive`` and ``best``, an array of (score, id).
    """
    anchor_blocks = anchors.count() // ANCHOR_BLOCK + 1
    row_blocks = rows.count() // ROW_BLOCK + 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        placed = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("anchor_block", "row_block")
    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("anchor_block", "row_block")

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        return compare(a, b) if len(a) and len(b) else _FOUND.empty_table()

    found = left.cogroup(right).applyInArrow(run, "anchor_id long, positive int, score long, id long")
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("score"), "id")))
    best = F.transform(F.slice(ranked, 1, size), lambda x: F.struct((-x["score"]).alias("score"), x["id"].alias("id")))
    return found.groupBy("anchor_id", "positive").agg(best.alias("best"))


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: Window = Window(),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Hard negatives for every row that ``is_anchor`` (a condition on ``id``) selects, searched among all rows.

    Components become floor(``scale`` * x); a score is the integer inner
    product with the anchor. For each of an anchor's best ``positives`` the
    best ``negatives`` within ``window`` are returned: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Ties go to the smaller id.

    Rows without id, label or vector, or with null or non-finite components,
    take no part. Of rows with one id that with the smallest label, then
    vector, counts. Labels are compared as 64-bit integers, and vectors must be
    of one length. An anchor without positives or negatives gives no rows.
    """
    rows = integer_vectors(embeddings, vector_column, scale).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector")
    )
    rows = rows.where("id is not null and label is not null").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r"))
    rows = stored(rows.select("id", "r.label", "r.vector"), "rows")
    anchors = rows.where(is_anchor)

    near = _compared(anchors, rows, lambda a, b: nearest_positives(a, b, positives), positives)
    near = stored(near.select(F.col("anchor_id").alias("id"), F.col("best").alias("near")), "positives")
    scored = stored(anchors.join(near.select("id", F.col("near.score").alias("scores")), "id"), "anchors")
    found = _compared(scored, rows, lambda a, b: window_negatives(a, b, negatives, window), negatives)
    found = stored(found, "negatives")
    discard(rows, scored)
    positive = F.element_at("near", F.col("positive") + 1)
    mined = found.join(near.withColumnRenamed("id", "anchor_id"), "anchor_id").withColumn("of", positive)
    return mined.select("anchor_id", "of", F.posexplode("best")).select(
        "anchor_id",
        F.col("of.id").alias("positive_id"),
        (F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias("negative_id"),
        F.col("of.score").alias("positive_score"),
        F.col("col.score").alias("negative_score"),
    )
