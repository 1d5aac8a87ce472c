"""Exact Jaccard similarity join of texts as sets of word shingles.

Texts of like size form a band. Per band, a hash deals the universe of
shingles into segments. Two sets that are similar enough differ in few
shingles, so by the pigeonhole principle some segment holds the same shingles
in both, or shingles that differ by one. Each text is therefore filed under
the shingles of its segments (as one signature a segment) and, for segments
that are given a one-deletion neighbourhood, also under them less each one.
How many segments get which treatment is chosen by cost, from the number of
texts in the band. Texts that share a signature are candidates, and all
candidates are verified on their whole sets.

Only links between different sets are searched; copies share a set. Links are
needed to find the groups of texts, so candidates that are already known to
be connected are left out: a large group of near copies costs about as many
comparisons as it has members, not their square.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spindle.llm.components import connected_components
from spindle.llm.hashed_text import hashed_words, mix, shingle_set
from spindle.llm.tables import add_columns, discard, join_groups, membership_filter, merged, split_rows, stored

# A band's largest size is so many times its smallest.
BAND_RATIO = 1.5
# Share of a text's shingles that an unrelated text may hold as well; used to estimate costs only.
COMMON_SHARE = 0.001
# Cost of comparing two candidates' sketches, in stored signatures.
COMPARE_COST = 0.1
# Bits of the sketch that goes with every signature.
SKETCH_BITS = 512
# A set is compared with so many others on either side of it before all pairs of a signature are.
_NEIGHBOURS = 64
# Rows whose sketches a task compares at once; a signature with more is a pass of its own.
_COMPARED_ROWS = 1 << 15
# Signatures (or packed shingles) that a task holds before it passes them on, and set keys that it remembers.
_HELD_SIGNATURES = 1 << 17
_SEEN_SETS = 1 << 17


@dataclass(frozen=True)
class Band:
    """Sizes ``low`` to ``high`` and the segments that serve them.

    The first ``deletions`` segments tolerate one difference, the other ones
    none. ``spare`` is how much more they tolerate together than two similar
    sets can differ, so that a match of empty segments can be ignored.
    """

    number: int
    low: int
    high: int
    segments: int
    deletions: int
    spare: int


def size_bands(largest: int) -> list[tuple[int, int]]:
    """Smallest and largest size of each band, up to ``largest``."""
    bands, low = [], 1
    while low <= largest:
        high = max(low, int(low * BAND_RATIO))
        bands.append((low, high))
        low = high + 1
    return bands


def most_differences(high: int, percent: int) -> int:
    """How many shingles two similar sets of at most ``high`` shingles can have that are not in both."""
    return 2 * high * (100 - percent) // (100 + percent)


def allocate(number: int, low: int, high: int, texts: int, percent: int) -> Band:
    """Choose a band's segments by cost: stored signatures plus expected candidates to compare."""
    differences = most_differences(high, percent)
    smallest = max(1, low * percent // 100)  # a text of the band below may be filed here too

    def plan(deletions: int) -> tuple[float, Band]:
        def cut(spare: int) -> tuple[int, float, float]:
            # A segment tolerates one difference less than it takes to miss it, or one more with its neighbourhood.
            segments = deletions + max(0, differences + 1 + spare - 2 * deletions)
            share = smallest / segments
            return segments, share, (segments - deletions) * exp(-share) + 2 * deletions * (1 + share) * exp(-share)

        # Enough spare tolerance for nearly all texts, or none where segments are mostly empty anyway.
        enough = (s for s in range(differences // 4 + 2) if s >= cut(s)[2] + 2 * sqrt(cut(s)[2]))
        spare = next(enough, 0)
        segments, share, _ = cut(spare)
        signatures = segments + deletions * high / segments
        alike = segments * share * exp(-2 * share) * COMMON_SHARE
        return texts * signatures + COMPARE_COST * texts * texts * alike / 2, Band(number, low, high, segments, deletions, spare)

    options = sorted({differences * part // 16 for part in range(9)})
    return min((plan(d) for d in options), key=lambda x: (x[0], x[1].deletions))[1]


def signatures(shingles: np.ndarray, band: Band) -> np.ndarray:
    """A set's signatures in a band: of its segments, and of its one-deletion neighbourhoods."""
    codes = mix(shingles + np.uint64(band.number + 1))
    # Segments are taken from high bits and sums of the low ones, so the two are unrelated.
    own = (codes >> np.uint64(32)) * np.uint64(band.segments) >> np.uint64(32)
    order = np.argsort(own, kind="stable")
    own, values = own[order].astype(np.int64), mix(codes[order])
    bounds = np.searchsorted(own, np.arange(band.segments + 1))
    totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
    sums, sizes = totals[bounds[1:]] - totals[bounds[:-1]], np.diff(bounds)
    # An empty segment matches every text that lacks it. Ignore such matches where the spare tolerance allows it.
    trivial = (sizes[band.deletions :] == 0).sum() + 2 * (sizes[: band.deletions] <= 1).sum()
    segments = np.arange(band.segments)
    if trivial <= band.spare:
        used = sizes > 0
        found, at = [sums[used]], [segments[used]]
    else:
        found, at = [sums], [segments]
    near = own < band.deletions
    if trivial <= band.spare:
        near &= sizes[own] > 1
    found.append(sums[own[near]] - values[near])
    at.append(own[near])
    return mix(np.concatenate(found) + mix(np.concatenate(at).astype(np.uint64) * np.uint64(1 << 20) + np.uint64(band.number)))


def shingle_sets(documents: DataFrame, words: int, text_column: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``set_key`` (the same for equal sets; NULL for texts without words) and two sketches of the set.

    ``sketch`` is short enough to go with every signature; ``fine`` grows with
    the set, so it also tells large sets apart.
    """

    def make(texts):
        for chunk in hashed_words(texts):
            sizes, keys, sketches, fine = [], [], [], []
            for row in range(chunk.last - chunk.first):
                shingles = shingle_set(chunk.hashes[chunk.bounds[row] : chunk.bounds[row + 1]], words)
                sizes.append(len(shingles))
                keys.append(_set_key(shingles))
                sketches.append(sketch(shingles))
                fine.append(sketch(shingles, max(SKETCH_BITS, 1 << len(shingles).bit_length())))
            yield [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary()), pa.array(fine, pa.binary())]

    return add_columns(documents, text_column, "n_shingles long, set_key long, sketch binary, fine binary", make)


def _set_key(shingles: np.ndarray) -> int | None:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0]) if len(shingles) else None


def _sets(texts: pa.Array, words: int):
    """The distinct sets of a column's texts with their keys."""
    for chunk in hashed_words(texts):
        for row in range(chunk.last - chunk.first):
            shingles = shingle_set(chunk.hashes[chunk.bounds[row] : chunk.bounds[row + 1]], words)
            if len(shingles):
                yield _set_key(shingles), shingles


def _distinct_sets(batches, words: int):
    """The sets of a task's texts; copies near each other come once."""
    seen: set[int] = set()
    for batch in batches:
        for key, shingles in _sets(batch.column(0), words):
            if key not in seen:
                if len(seen) >= _SEEN_SETS:
                    seen.clear()
                seen.add(key)
                yield key, shingles


def link_documents(documents: DataFrame, words: int, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents by links between texts that share enough ``words``-word shingles.

    Two texts link when 100 * shared >= ``percent`` * all distinct shingles of
    both. A text with fewer words is one shingle; null texts and texts without
    words link with nothing. Returns per row the id, ``n_shingles`` and
    ``component_id``: the smallest id reachable by links, the own one included.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketched = stored(shingle_sets(texts, words).select("id", "n_shingles", "set_key", "sketch", "fine"), "sizes")
    components = set_components(texts, sketched, words, percent)
    sized = sketched.drop("sketch", "fine")
    # Rows per set, then sets per component: both can be very many, so no join may gather them in one task.
    sets = sized.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    sets = sets.join(components, F.col("set_key") == F.col("node"), "left").where("rows > 1 or component is not null")
    sets = stored(sets.select("set_key", "first", "rows", F.coalesce("component", "set_key").alias("component")), "sets")
    groups = sets.groupBy("component").agg(F.min("first").alias("smallest"), F.count("*").alias("members"))
    groups = stored(groups, "groups")
    placed = stored(join_groups(sets.drop("first"), groups, "component", "members").select("set_key", "rows", "smallest"), "placed")
    discard(components, sets, groups)
    return join_groups(sized, placed, "set_key", "rows").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("smallest", "id").alias("component_id")
    )


def one_per_group(documents: DataFrame, words: int, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one document of each group that ``link_documents`` finds, with all its columns.

    Of rows that agree in id and text one stays. Texts without words belong to
    no group, so different ids keep theirs.
    """
    keyed = documents.withColumn("__row", F.xxhash64(F.col(id_column), F.col(text_column)))
    linked = link_documents(keyed, words, percent, "__row", text_column)
    rows = linked.groupBy("__row").agg(F.first("component_id").alias("first"), F.count("*").alias("copies"))
    rows = stored(rows.where("first != __row or copies > 1"), "copies")
    # Most documents have no copy at all and needn't be shuffled.
    copies, single = split_rows(keyed, "__row", membership_filter(rows, "__row"))
    gone = rows.where("first != __row").select("__row")
    return single.unionByName(copies.join(gone, "__row", "left_anti").dropDuplicates(["__row"])).select(*documents.columns)


def set_components(texts: DataFrame, sized: DataFrame, words: int, percent: int) -> DataFrame:
    """Components (``node``, ``component``) of the sets that link with a different one."""
    largest = sized.agg(F.max("n_shingles")).first()[0] or 0
    limits = size_bands(largest * 100 // percent)
    edges = np.array([low for low, _ in limits], np.int64)
    shared_edges = F.array(*[F.lit(int(low)) for low in edges]) if limits else F.array(F.lit(1))
    band = F.size(F.filter(shared_edges, lambda low: low <= F.col("n_shingles"))) - 1
    counts = {r["band"]: r["n"] for r in sized.groupBy(band.alias("band")).agg(F.approx_count_distinct("set_key").alias("n")).collect()}
    bands = [
        allocate(n, low, high, counts.get(n, 0) + counts.get(n - 1, 0), percent) for n, (low, high) in enumerate(limits)
    ]

    def file(batches):
        found, keys, sizes, held = [], [], [], 0

        def filed():
            arrays = [np.concatenate(found).view(np.int64), np.repeat(keys, list(map(len, found))), np.repeat(np.array(sizes, np.int32), list(map(len, found)))]
            return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["signature", "key", "size"])

        for key, shingles in _distinct_sets(batches, words):
            size = len(shingles)
            first = int(np.searchsorted(edges, size, side="right")) - 1
            last = int(np.searchsorted(edges, size * 100 // percent, side="right")) - 1
            for own in bands[first : last + 1]:
                if most_differences(own.high, percent):
                    found.append(signatures(shingles, own))
                    keys.append(key)
                    sizes.append(size)
                    held += len(found[-1])
            if held > _HELD_SIGNATURES:
                yield filed()
                found, keys, sizes, held = [], [], [], 0
        if held:
            yield filed()

    filed = texts.select("text").mapInArrow(file, "signature long, key long, size int")
    # Signatures that only one set has lead nowhere.
    same = W.partitionBy("signature")
    several = F.min("key").over(same) != F.max("key").over(same)
    shared = stored(filed.withColumn("several", several).where("several").drop("several").distinct(), "signatures")
    sketches = sized.where("set_key is not null").groupBy(F.col("set_key").alias("key"))
    sketches = stored(sketches.agg(*(F.first(c).alias(c) for c in ("n_shingles", "sketch", "fine"))), "sketches")

    components = stored(shared.sparkSession.createDataFrame([], "node long, component long"), "components")
    for way in ("closest", "closest", "all"):
        rest = _unconnected(shared, components, shared.count())
        discard(shared)
        shared, rows = rest, rest.count()
        if not rows:
            break
        if way == "closest":
            near = stored(_compare_sketches(_sketched(shared, sketches.select("key", "sketch"), rows), percent, closest=True), "near")
            discard(shared)
            # Sets that no other one of their signature comes near have no link to find there.
            shared = near
            pairs = merged(near.where("b is not null").groupBy(F.col("key").alias("a")).agg(F.min_by("b", "away").alias("b")), rows)
        else:
            pairs = _compare_sketches(_sketched(shared, sketches.select("key", "sketch"), rows), percent, closest=False)
        pairs = merged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), rows)
        pairs = stored(_likely(pairs, sketches.select("key", "n_shingles", "fine"), percent), "pairs")
        sets = stored(_sets_of_pairs(texts, sized, pairs, words), "sets")
        links = _verified(pairs, sets, percent)
        discard(pairs, sets)
        # What is connected already counts as one link per set.
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        grown = connected_components(links.union(known))
        discard(links, components)
        components = grown
    discard(shared, sketches)
    return components


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose fine sketches don't rule out a link, so that few whole sets have to be moved."""
    sides = [sketches.toDF(side, f"{side}_size", f"{side}_bits") for side in ("a", "b")]

    def compare(batches):
        for batch in batches:
            a, b = (batch.column(c).to_pylist() for c in ("a_bits", "b_bits"))
            both = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
            bits = np.fromiter(map(differing_bits, a, b), np.int64, len(a))
            yield batch.select(["a", "b"]).filter(pa.array(bits <= both * (100 - percent) // (100 + percent)))

    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(compare, "a long, b long")


def _sets_of_pairs(texts: DataFrame, sized: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """The sets of all pairs: ``key`` and ``shingles`` (packed, ascending)."""
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    ids = sized.where("id is not null").join(keys, F.col("set_key") == F.col("key"), "left_semi")
    needed = membership_filter(ids, "id")

    def wanted(batches):
        for batch in batches:
            ids = batch.column("id")
            # Texts without an id can't be told apart before they are split.
            found = pc.or_(pc.is_null(ids), pa.array(needed(pc.fill_null(ids, 0).to_numpy())))
            yield batch.select(["text"]).filter(found)

    def pack(batches):
        rows, held = [], 0

        def packed():
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary()))]
            return pa.RecordBatch.from_arrays(columns, ["key", "shingles"])

        for key, shingles in _distinct_sets(wanted(batches), words):
            rows.append((key, shingles.tobytes()))
            held += len(shingles)
            if held > _HELD_SIGNATURES:
                yield packed()
                rows, held = [], 0
        if rows:
            yield packed()

    packed = texts.select("id", "text").mapInArrow(pack, "key long, shingles binary")
    return packed.join(keys, "key", "left_semi").dropDuplicates(["key"])


def _unconnected(shared: DataFrame, components: DataFrame, rows: int) -> DataFrame:
    """The signatures whose sets are in different components, with each set's ``component``."""
    grouped = shared.select("signature", "key", "size").join(components, F.col("key") == F.col("node"), "left")
    grouped = grouped.select("signature", "key", "size", F.coalesce("component", "key").alias("component"))
    same = W.partitionBy("signature")
    apart = F.min("component").over(same) != F.max("component").over(same)
    return stored(merged(grouped.withColumn("apart", apart).where("apart").drop("apart"), rows), "apart")


def _sketched(filed: DataFrame, sketches: DataFrame, rows: int) -> DataFrame:
    """``rows`` signatures with their sets' sketches, in the order of the signatures."""
    joined = merged(merged(filed.join(sketches, "key"), rows).repartition("signature"), rows)
    return joined.sortWithinPartitions("signature", "size", "key")


def sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """For each of ``bits`` buckets (a power of two), whether it holds an odd number of shingles.

    A shingle that only one of two sets holds changes one bit, so the sets
    differ in at least as many shingles as their sketches do in bits.
    """
    return np.packbits(np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ; the longer one is first folded to the length of the other."""
    size, bits = min(len(a), len(b)), 0
    for one in (a, b):
        for first in range(0, len(one), size):
            bits ^= int.from_bytes(one[first : first + size])
    return bits.bit_count()


def _compare_sketches(filed: DataFrame, percent: int, closest: bool) -> DataFrame:
    """What sizes and sketches say about sets that share a signature and are in different components.

    Rows come sorted by signature and size. All pairs (``a``, ``b``) that may be links
    are returned, or with ``closest`` the rows that may have one, each with its
    likeliest partner ``b`` and the bits that differ as ``away``. For the
    latter a set is compared with its neighbours and the signature's first
    set only, so many copies cost no more than their number; where that leaves
    sets out, rows without a partner stay as well.
    """

    def compared(table: pa.Table):
        signature, keys, sizes, components = (table[c].to_numpy().astype(np.int64) for c in ("signature", "key", "size", "component"))
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(-1, 8)
        bounds = np.concatenate(([0], np.flatnonzero(np.diff(signature)) + 1, [len(signature)]))
        first, end = (np.repeat(x, np.diff(bounds)) for x in (bounds[:-1], bounds[1:]))
        away, partner = np.full(len(keys), 513), np.zeros(len(keys), np.int64)

        def near(a, b):
            both, least = sizes[a] + sizes[b], np.minimum(sizes[a], sizes[b])
            fits = np.flatnonzero((components[a] != components[b]) & (least * 100 >= (both - least) * percent))
            a, b = a[fits], b[fits]
            bits = np.bitwise_count(sketches[a] ^ sketches[b]).sum(1, dtype=np.int64)
            fits = bits <= both[fits] * (100 - percent) // (100 + percent)
            return a[fits], b[fits], bits[fits]

        def keep(a, b, bits):
            better = bits < away[a]
            away[a[better]], partner[a[better]] = bits[better], keys[b[better]]

        rows, step = np.arange(len(keys)), 1
        while len(rows := rows[rows + step < end[rows]]) and not (closest and step > _NEIGHBOURS):
            # Sets further on are larger still.
            rows = rows[sizes[rows] * 100 >= sizes[rows + step] * percent]
            a, b, bits = near(rows, rows + step)
            if closest:
                keep(a, b, bits)
                keep(b, a, bits)
            elif len(a):
                yield pa.RecordBatch.from_arrays([pa.array(keys[a]), pa.array(keys[b])], ["a", "b"])
            step += 1
        if closest:
            far = np.flatnonzero(np.arange(len(keys)) - first > _NEIGHBOURS)
            keep(*near(far, first[far]))
            kept = np.flatnonzero((away < 513) | (end - first > _NEIGHBOURS + 1))
            found = [pa.array(signature[kept]), pa.array(keys[kept]), pa.array(sizes[kept].astype(np.int32))]
            found += [pa.array(x[kept], mask=away[kept] == 513) for x in (partner, away)]
            yield pa.RecordBatch.from_arrays(found, ["signature", "key", "size", "b", "away"])

    def compare(batches):
        waiting, rows, enough = [], 0, _COMPARED_ROWS
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
                rows += len(batch)
            if not rows or (batch is not None and rows < enough):
                continue
            table = pa.Table.from_batches(waiting)
            # The last signature may go on in the next batch.
            changes = np.flatnonzero(np.diff(table["signature"].to_numpy()))
            whole = rows if batch is None else int(changes[-1]) + 1 if len(changes) else 0
            if whole:
                yield from compared(table.slice(0, whole))
            waiting, rows = table.slice(whole).to_batches(), rows - whole
            enough = max(_COMPARED_ROWS, 2 * rows)

    kind = "signature long, key long, size int, b long, away long" if closest else "a long, b long"
    return filed.select("signature", "key", "size", "component", "sketch").mapInArrow(compare, kind)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("right"))

    def compare(batches):
        for batch in batches:
            similar = []
            for a, b in zip(batch.column("left"), batch.column("right")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return stored(pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long"), "links")
