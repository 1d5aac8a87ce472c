"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed in one of its
leaves. A query walks the tree best bin first: a priority queue holds the
branches passed by, nearest centre first, and yields leaves in the order in
which they are worth visiting. How many leaves a query visits is not guessed:
for some probe vectors the true neighbours are found exactly, and visits are
widened until the leaves visited hold the wanted share of them.

Copies of a vector are searched once: each distinct vector keeps its smallest
ids, as many as an answer can show.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spindle.llm.tables import stored

# Most vectors that the tree is fitted on, and most that the visits are calibrated with.
SAMPLE_ROWS = 20_000
PROBE_ROWS = 200
BRANCHES = 8
LEAF_ROWS = 100
# Share of the probes' true neighbours that the visited leaves must hold.
RECALL = 0.97
# Vectors of one leaf that are compared at once; a larger leaf is split into blocks.
BLOCK_ROWS = 4096


@dataclass
class Node:
    """A branch of the tree; without children it is the leaf with number ``leaf``."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def fit_tree(vectors: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS, seed: int = 0) -> tuple[Node, int]:
    """Split vectors by k-means, again and again, until no leaf holds more than ``leaf_rows``."""
    rng = np.random.default_rng(seed)
    leaves = 0

    def grow(rows: np.ndarray) -> Node:
        nonlocal leaves
        if len(rows) > leaf_rows:
            centres = rows[rng.choice(len(rows), branches, replace=False)]
            for _ in range(10):
                own = distances(rows, centres).argmin(1)
                centres = np.array([rows[own == c].mean(0) if (own == c).any() else centres[c] for c in range(branches)])
            own = distances(rows, centres).argmin(1)
            groups = [rows[own == c] for c in range(branches)]
            if max(map(len, groups)) < len(rows):
                used = [c for c in range(branches) if len(groups[c])]
                return Node(centres=centres[used], children=[grow(groups[c]) for c in used])
        leaves += 1
        return Node(leaf=leaves - 1)

    return grow(vectors), leaves


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, quickly and approximately."""
    return (rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1)


def file_vectors(tree: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector belongs to: that of the nearest centre at every branch."""
    result = np.zeros(len(vectors), np.int32)
    todo = [(tree, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if not node.children:
            result[rows] = node.leaf
        elif len(rows):
            own = distances(vectors[rows], node.centres).argmin(1)
            todo += [(child, rows[own == c]) for c, child in enumerate(node.children)]
    return result


def best_bins(tree: Node, query: np.ndarray, visits: int) -> list[int]:
    """The first ``visits`` leaves in best-bin-first order."""
    found, queue, order = [], [(0.0, 0, tree)], 0
    while queue and len(found) < visits:
        node = heapq.heappop(queue)[2]
        while node.children:
            away = ((node.centres - query) ** 2).sum(1)
            nearest = int(away.argmin())
            for c, child in enumerate(node.children):
                if c != nearest:
                    order += 1
                    heapq.heappush(queue, (float(away[c]), order, child))
            node = node.children[nearest]
        found.append(node.leaf)
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest_in_block(copies: list[list[int]], vectors: np.ndarray, queries: np.ndarray, size: int) -> list[list[tuple[float, int]]]:
    """Each query's nearest ids in a block by exact distance, smaller ids first among equals."""
    result = []
    for query in queries:
        away = np.sqrt(((vectors - query) ** 2).sum(1))
        limit = np.partition(away, size - 1)[size - 1] if len(away) > size else np.inf
        near = np.flatnonzero(away <= limit)
        result.append(heapq.nsmallest(size, ((float(away[i]), int(c)) for i in near for c in copies[i])))
    return result


def usable_vectors(embeddings: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids with vectors as doubles; without rows that are null, zero or hold null or non-finite parts."""
    vectors = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def search_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    neighbours: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The nearest other rows of each row that ``is_query`` (a condition on ``id``) selects.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id under
    ``id_column`` and ``score``, the Euclidean distance of the original
    vectors in double precision; ties go to the smaller id. Rows whose vectors
    are null, zero or hold null or non-finite parts take no part. Repeated ids
    with one vector count once. All vectors need the same length.
    """
    spark = embeddings.sparkSession
    usable = usable_vectors(embeddings, id_column, vector_column).distinct()
    # -0.0 and 0.0 are the same place, so they must give the same key.
    key = F.sha2(F.array_join(F.transform("vector", lambda x: (x + 0.0).cast("string")), ","), 256)
    keyed = usable.withColumn("key", key)
    # An answer leaves out the query's own id, hence one more. Spark cuts the groups before it shuffles them.
    first = F.row_number().over(W.partitionBy("key").orderBy("id"))
    kept = keyed.withColumn("place", first).where(F.col("place") <= neighbours + 1)
    distinct = kept.groupBy("key").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = stored(distinct, "vectors")
    total = distinct.count()
    queries = keyed.where(is_query).select("id", "key", "vector")

    drawn = distinct.where(F.rand(7) < min(1.0, SAMPLE_ROWS / max(total, 1))).select("vector").limit(2 * SAMPLE_ROWS)
    sample = _matrix(drawn.toArrow()["vector"].combine_chunks())
    tree, leaves = fit_tree(sample)
    shared = spark.sparkContext.broadcast(tree)

    def assign(batches):
        for batch in batches:
            leaf = file_vectors(shared.value, _matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    filed = stored(distinct.mapInArrow(assign, "key string, vector array<double>, ids array<long>, leaf int"), "leaves")
    visits = _calibrated_visits(filed, tree, leaves, sample, neighbours)

    def plan(batches):
        for batch in batches:
            bins = [best_bins(shared.value, q, visits) for q in _matrix(batch.column("vector"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bins, pa.list_(pa.int32()))], [*batch.schema.names, "bins"])

    # Copies among the queries are searched once, too.
    sought = queries.select("key", "vector").dropDuplicates(["key"])
    planned = stored(sought.mapInArrow(plan, "key string, vector array<double>, bins array<int>"), "plans")
    visitors = planned.select(F.col("key").alias("query"), F.col("vector").alias("sought"), F.explode("bins").alias("leaf"))
    # A leaf's vectors and the queries that visit it are split into blocks; each pair of blocks is one group.
    count = F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
    blocks = filed.groupBy("leaf").agg(count.alias("blocks"))
    parts = visitors.groupBy("leaf").agg(count.alias("parts"))
    sizes = stored(blocks.join(parts, "leaf"), "sizes")  # a row per leaf, of which the sample bounds the number

    def spread(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Give rows their block among ``own`` and repeat them for each of ``other``."""
        placed = df.join(F.broadcast(sizes), "leaf").withColumn(f"{own}_no", F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
        return placed.withColumn(f"{other}_no", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("blocks", "parts")

    group = ["leaf", "blocks_no", "parts_no"]
    visiting, visited = spread(visitors, "query", "parts", "blocks"), spread(filed, "key", "blocks", "parts")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if len(left) and len(right):
            vectors, copies = _matrix(right["vector"].combine_chunks()), right["ids"].to_pylist()
            sought = _matrix(left["sought"].combine_chunks())
            for query, near in zip(left["query"].to_pylist(), nearest_in_block(copies, vectors, sought, neighbours + 1)):
                rows.append({"query": query, "near": [{"score": s, "id": i} for s, i in near]})
        return pa.Table.from_pylist(rows, _NEAR)

    found = (
        visiting.groupBy(*group)
        .cogroup(visited.groupBy(*group))
        .applyInArrow(compare, "query string, near array<struct<score:double,id:long>>")
    )
    # Merged block by block, an answer never holds more than one block's worth of rows too many.
    best = found.groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, neighbours + 1).alias("near"))
    own = queries.select(F.col("id").alias("query_id"), F.col("key").alias("query")).join(best, "query")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, neighbours)
    return own.select("query_id", F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias(id_column), F.col("col.score").alias("score")
    )


_NEAR = pa.schema([("query", pa.string()), ("near", pa.list_(pa.struct([("score", pa.float64()), ("id", pa.int64())])))])


def _calibrated_visits(filed: DataFrame, tree: Node, leaves: int, sample: np.ndarray, neighbours: int) -> int:
    """How many leaves to visit so that they hold ``RECALL`` of the probes' true neighbours.

    The probes' true neighbours come from comparing them with every vector.
    """
    probes = sample[np.random.default_rng(1).permutation(len(sample))[:PROBE_ROWS]]
    if leaves < 2 or not len(probes):
        return 1
    shared = filed.sparkSession.sparkContext.broadcast(probes)

    def nearest(batches):
        best = [[] for _ in shared.value]
        for batch in batches:
            away = distances(shared.value, _matrix(batch.column("vector")))
            leaf = batch.column("leaf").to_numpy()
            for probe, row in enumerate(away):
                near = np.argpartition(row, neighbours)[: neighbours + 1] if len(row) > neighbours + 1 else np.arange(len(row))
                best[probe] = heapq.nsmallest(neighbours + 1, best[probe] + [(float(row[i]), int(leaf[i])) for i in near])
        rows = [(probe, s, leaf) for probe, near in enumerate(best) for s, leaf in near]
        columns = list(zip(*rows)) or [(), (), ()]
        types = (pa.int32(), pa.float64(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["probe", "away", "leaf"])

    rank = F.row_number().over(W.partitionBy("probe").orderBy("away"))
    near = filed.select("vector", "leaf").mapInArrow(nearest, "probe int, away double, leaf int").withColumn("rank", rank)
    true = near.where(F.col("rank").between(2, neighbours + 1)).toPandas()  # the nearest is the probe itself
    places = []
    for probe, group in true.groupby("probe"):
        order = {leaf: place for place, leaf in enumerate(best_bins(tree, probes[probe], leaves))}
        places += [order[leaf] for leaf in group["leaf"]]
    return int(np.quantile(places, RECALL, method="higher")) + 1 if places else 1
