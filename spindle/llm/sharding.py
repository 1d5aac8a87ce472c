"""Dealing documents into shards of equal size with a k-d tree over their metadata.

The tree starts with all documents. Every node is split along the dimension
in which its documents lie widest apart, at the weighted median: the place
that leaves half of the bytes on either side. Splitting ends when a leaf has
its share of the bytes. A shard so holds documents that resemble each other in
source, language or length, and readers can skip shards by metadata.

A median is found without sorting: a histogram over the leading bits of the
sort keys shows in which bin it lies, the next histogram looks only into that
bin. The nodes of a level are split together, so the number of passes depends
on the depth of the tree alone. Only a few narrow columns take part, never
the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.llm.tables import discard, stored

# A sort key: the place on the node's dimension, then the text, then the row.
_POINT_BITS, _TEXT_BITS, _ROW_BITS = 20, 28, 15
# Bits of the sort key that one histogram tells apart.
_STEP_BITS = 16
# Rows that are numbered in one window.
_BLOCK_ROWS = 1 << 15


def shards_for(documents: DataFrame, target_bytes: int, text_column: str = "text") -> int:
    """How many shards hold the documents when none should have more than about ``target_bytes``."""
    total = documents.agg(F.sum(_size(text_column))).first()[0] or 0
    return max(1, -(-total // target_bytes))


def assign_shards(documents: DataFrame, dimensions: list[str], shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every document a shard and a place in it.

    Returns ``id_column``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in
    each shard, in an order that mixes the shard's documents). Shards have
    equal sizes, up to about the size of one document.

    ``dimensions`` are numeric, time or text columns; values of a text column
    lie at places that depend on their hash. NULL and NaN lie at the lowest
    place. Documents with equal metadata and equal texts stay together unless
    a median falls among them. A null text counts as empty, repeated rows
    count each, and with fewer documents than shards some shards are empty.
    """
    text, size = F.coalesce(F.col(text_column), F.lit("")), _size(text_column)
    points = _points(documents, dimensions)
    rest = F.shiftleft(F.xxhash64(text).bitwiseAND((1 << _TEXT_BITS) - 1), _ROW_BITS) + F.xxhash64(
        F.lit("row"), F.col(id_column)
    ).bitwiseAND((1 << _ROW_BITS) - 1)
    rows = documents.select(
        F.col(id_column).alias("id"),
        size.alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("crc"),
        F.array(*[F.shiftleft(p, _TEXT_BITS + _ROW_BITS) + rest for p in points]).alias("keys"),
        F.lit(0).alias("node"),
    )
    rows = stored(rows, "shards")
    leaves = {0: shards}  # of each node, which is known by the number of its first shard
    while any(count > 1 for count in leaves.values()):
        cuts = _medians(rows, leaves)
        if not cuts:  # no rows
            break
        right = F.when(F.element_at("keys", F.col("dimension") + 1) >= F.col("cut"), F.col("step")).otherwise(0)
        table = rows.sparkSession.createDataFrame(cuts, "node int, dimension int, cut long, step int")
        # One row per node, so never more than there are shards.
        split = rows.join(F.broadcast(table), "node", "left")
        split = stored(split.withColumn("node", F.col("node") + F.coalesce(right, F.lit(0))).select(*rows.columns), "shards")
        discard(rows)
        rows = split
        leaves = {n: c for node, count in leaves.items() for n, c in _halves(node, count)}
    return _numbered(rows).select(F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"), F.col("node").alias("shard"), "slot")


def write_shards(documents: DataFrame, assigned: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write whole documents as Parquet, one folder per shard, in the order of their slots.

    ``assigned`` comes from ``assign_shards``; ids must be unique.
    """
    placed = documents.join(assigned.select(id_column, "shard", "slot"), id_column)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def _size(text_column: str) -> Column:
    return F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1


def _halves(node: int, leaves: int) -> list[tuple[int, int]]:
    return [(node, leaves)] if leaves < 2 else [(node, leaves // 2), (node + leaves // 2, leaves - leaves // 2)]


def _points(documents: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension's place as an integer below 2^20, equal values at equal places."""
    top = (1 << _POINT_BITS) - 1
    texts = {d for d in dimensions if isinstance(documents.schema[d].dataType, (T.StringType, T.BinaryType, T.BooleanType))}
    values = {d: F.nanvl(F.col(f"`{d}`").cast("double"), F.lit(None)) for d in dimensions if d not in texts}
    limits = documents.agg(F.lit(0), *[f(v) for v in values.values() for f in (F.min, F.max)]).first()[1:]
    ranges = dict(zip(values, zip(limits[::2], limits[1::2])))
    points = []
    for d in dimensions:
        if d in texts:
            point = F.xxhash64(F.lit("place"), F.col(f"`{d}`").cast("string")).bitwiseAND(top)
            point = F.when(F.col(f"`{d}`").isNotNull(), point)
        else:
            low, high = ranges[d]
            width = (high or 0) - (low or 0)
            point = F.floor((values[d] - low) / width * top) if width > 0 else F.lit(0)
        points.append(F.coalesce(point, F.lit(0)).cast("long"))
    return points


def _medians(rows: DataFrame, leaves: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """Where to split each node that is no leaf yet: (node, dimension, first key on the right, nodes on the left)."""
    dimensions = len(rows.select("keys").first()[0]) if not rows.isEmpty() else 0
    shift = _TEXT_BITS + _ROW_BITS
    places = [F.shiftright(F.element_at("keys", d + 1), shift) for d in range(dimensions)]
    widths = [(F.max(p) - F.min(p)).alias(f"w{d}") for d, p in enumerate(places)]
    nodes = rows.groupBy("node").agg(F.sum("size").alias("bytes"), *widths).collect() if dimensions else []
    # node, dimension, bytes that belong on the left, leading bits of the median's key, bytes below them
    open_nodes = []
    for n in nodes:
        if leaves[n.node] > 1:
            widest = max(range(dimensions), key=lambda d: (n[f"w{d}"], -d))
            left = leaves[n.node] // 2
            open_nodes.append((n.node, widest, n.bytes * left / leaves[n.node], 0, 0))
    cuts, shift = [], shift + _POINT_BITS
    while open_nodes:
        known, shift = shift, max(0, shift - _STEP_BITS)
        table = rows.sparkSession.createDataFrame(open_nodes, "node int, dimension int, wanted double, prefix long, below long")
        key = F.element_at("keys", F.col("dimension") + 1)
        inside = rows.join(F.broadcast(table), "node").withColumn("key", key).where(F.shiftright("key", known) == F.col("prefix"))
        bins = inside.groupBy("node", F.shiftright("key", shift).alias("bin")).agg(
            F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"), F.first("wanted").alias("wanted"), F.first("below").alias("below")
        )
        upto = F.col("below") + F.sum("bytes").over(W.partitionBy("node").orderBy("bin"))
        # The first bin that reaches the wanted bytes holds the median.
        reached = bins.withColumn("upto", upto).where("upto >= wanted").groupBy("node")
        found = {r.node: r.m for r in reached.agg(F.min(F.struct("bin", "upto", "bytes", "low", "high")).alias("m")).collect()}
        still = []
        for node, dimension, wanted, _, _ in open_nodes:
            median = found[node]
            if median.low < median.high:
                still.append((node, dimension, wanted, median.bin, median.upto - median.bytes))
            else:  # rows of one key go to the side that brings the halves closer to what is wanted
                on_left = median.upto - wanted <= wanted - (median.upto - median.bytes)
                cuts.append((node, dimension, median.low + on_left, leaves[node] // 2))
        open_nodes = still
    return cuts


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``slot``: consecutive numbers within each node, without a window over a whole node."""
    largest = rows.groupBy("node").count().agg(F.max("count")).first()[0] or 0
    blocks = largest // _BLOCK_ROWS + 1
    order = F.xxhash64("id", "crc")
    blocked = rows.withColumn("order", order).withColumn("block", F.pmod("order", F.lit(blocks)))
    counts = blocked.groupBy("node", "block").count()
    before = F.sum("count").over(W.partitionBy("node").orderBy("block")) - F.col("count")
    starts = counts.select("node", "block", before.alias("start"))
    place = F.row_number().over(W.partitionBy("node", "block").orderBy("order", "id", "crc", "size"))
    return blocked.join(starts, ["node", "block"]).withColumn("slot", F.col("start") + place - 1)
