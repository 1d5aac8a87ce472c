"""Benchmark decontamination: documents that hold a benchmark item's text.

An item is in a document if a window of the document, as long as the item,
reaches ``SIMILARITY``: the weighted Jaccard similarity of their word shingles.
Such a window lacks at most a fixed share of the item's shingles, so it holds
one of any choice of slightly more than that. These seeds are looked up at
every place of a document, and around each one found every window is compared
exactly. No window that is similar enough is missed.

The benchmark must be small enough for a worker's memory (about 50 bytes a
word); the documents are read once, in place, and never shuffled.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.hashed_text import hashed_words, shingle_hashes
from spindle.llm.tables import add_columns

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Bytes of benchmark text that are searched at once.
PART_BYTES = 16 << 20

_HITS = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("similarity", pa.float64())]))


class BenchmarkIndex:
    """Benchmark items by their seeds: shingles of which every similar window holds one."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.sizes, self.shingles = [], [], []
        for chunk in hashed_words(pa.array([text for _, text in items], pa.string())):
            for row in range(chunk.last - chunk.first):
                words = chunk.hashes[chunk.bounds[row] : chunk.bounds[row + 1]]
                if len(words):
                    self.ids.append(items[chunk.first + row][0])
                    self.sizes.append(len(words))
                    self.shingles.append(np.unique(shingle_hashes(words, SHINGLE_WORDS), return_counts=True))
        # Items shorter than a shingle are one shingle of their own length.
        self.seeds = {}
        for width in {min(size, SHINGLE_WORDS) for size in self.sizes}:
            self.seeds[width] = self._seeds([i for i, size in enumerate(self.sizes) if min(size, SHINGLE_WORDS) == width])

    def _seeds(self, items: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A filter of the seeds' low bits, the seeds in order, and the item of each."""
        known, uses = np.unique(np.concatenate([self.shingles[i][0] for i in items]), return_counts=True)
        seeds, owners = [], []
        for item in items:
            shingles, counts = self.shingles[item]
            # The fewest items share the first ones, so few places of a document fit by chance.
            order = np.argsort(uses[np.searchsorted(known, shingles)], kind="stable")
            missing = int(counts.sum() * (1 - SIMILARITY) + 1e-6)
            needed = np.searchsorted(np.cumsum(counts[order]), missing, side="right") + 1
            seeds.append(shingles[order[:needed]])
            owners.append(np.full(needed, item))
        seeds, owners = np.concatenate(seeds), np.concatenate(owners)
        order = np.argsort(seeds, kind="stable")
        low = np.zeros(1 << (16 * len(seeds)).bit_length(), bool)
        low[(seeds & np.uint64(len(low) - 1)).astype(np.int64)] = True
        return low, seeds[order], owners[order]

    def matches(self, words: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, float]]:
        """Items found in texts whose words follow each other: (row, item) to first word and similarity.

        ``rows`` holds each word's text; text i has the words from ``bounds[i]`` to ``bounds[i + 1]``.
        """
        found: dict[tuple[int, int], tuple[int, float]] = {}
        for width, (low, seeds, owners) in self.seeds.items():
            if len(words) < width:
                continue
            shingles = shingle_hashes(words, width)
            places = np.flatnonzero(low[(shingles & np.uint64(len(low) - 1)).astype(np.int64)])
            places = places[rows[places] == rows[places + width - 1]]
            first = np.searchsorted(seeds, shingles[places])
            counts = np.searchsorted(seeds, shingles[places], side="right") - first
            if not counts.sum():
                continue
            item = owners[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
            places = np.repeat(places, counts)
            order = np.lexsort((places, item, rows[places]))
            item, places = item[order], places[order]
            text = rows[places]
            starts = np.flatnonzero(np.concatenate(([True], (item[1:] != item[:-1]) | (text[1:] != text[:-1]))))
            for a, b in zip(starts, np.append(starts[1:], len(places)) - 1):
                row, own = int(text[a]), int(item[a])
                best = self._best_window(own, width, shingles, places[a], places[b], bounds[row], bounds[row + 1])
                if best[1] >= SIMILARITY:
                    found[row, own] = best
        return found

    def _best_window(
        self, item: int, width: int, shingles: np.ndarray, first: int, last: int, begin: int, end: int
    ) -> tuple[int, float]:
        """First word and similarity of the window most similar to ``item``, the earliest of equals.

        Compares all windows that reach the shingles ``first`` to ``last`` of
        the text from word ``begin`` to ``end``; what lies outside the text is cut off.
        """
        own, counts = self.shingles[item]
        size, total = self.sizes[item], counts.sum()
        reach = size - width
        low = first - reach
        starts = np.arange(low, last + 1)
        here = shingles[max(low, begin) : min(last + reach, end - width) + 1]
        kind = np.minimum(np.searchsorted(own, here), len(own) - 1)
        places = np.flatnonzero(own[kind] == here)
        places = places[np.argsort(kind[places], kind="stable")]
        kind, places = kind[places], places + max(low, begin)
        # A shingle counts in a window as often as in the item: not where as many earlier ones are inside.
        earlier = np.arange(len(places)) - counts[kind]
        full = (earlier >= 0) & (kind[earlier] == kind)
        since = np.maximum(places - reach, np.where(full, places[earlier] + 1, low))
        since = np.maximum(since, low)
        steps = np.bincount(since - low, minlength=len(starts) + 1)[: len(starts)].astype(np.int64)
        steps -= np.bincount(np.minimum(places + 1 - low, len(starts)), minlength=len(starts) + 1)[: len(starts)]
        shared = np.cumsum(steps)
        held = np.minimum(starts + size, end) - np.maximum(starts, begin) - width + 1
        scores = shared / (total + held - shared)
        best = int(np.argmax(scores))
        return int(max(starts[best], begin)), float(scores[best])


# The index that this worker built last, under its key.
_built: dict[str, BenchmarkIndex] = {}


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", id_column: str = "item_id"
) -> DataFrame:
    """Add ``benchmark_items``: the items that each document's whole text holds.

    An array of structs, by item id: ``item_id``, ``first_word`` (its place in
    the document) and ``similarity``; empty for clean, null and empty texts.
    Items without words, or without an id, are never found. A benchmark of
    more than ``PART_BYTES`` is searched in parts, one after the other.
    """
    items = benchmark.where(F.col(id_column).isNotNull() & F.col("text").isNotNull())
    items = items.select(F.col(id_column).cast("long").alias("id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    kind = "benchmark_items array<struct<item_id:bigint,first_word:int,similarity:double>>"
    found = documents.withColumn("benchmark_items", F.array().cast(kind.split(" ", 1)[1]))
    for part in range(parts):
        rows = [(r["id"], r["text"]) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()]
        shared, key = documents.sparkSession.sparkContext.broadcast(rows), uuid.uuid4().hex

        def make(texts, shared=shared, key=key):
            if key not in _built:
                _built.clear()
                _built[key] = BenchmarkIndex(shared.value)
            index = _built[key]
            for words in hashed_words(texts):
                hits = [[] for _ in range(words.last - words.first)]
                for (row, item), (start, score) in index.matches(words.hashes, words.rows(), words.bounds).items():
                    hits[row].append({"item_id": index.ids[item], "first_word": start - int(words.bounds[row]), "similarity": score})
                yield [pa.array([sorted(h, key=lambda x: x["item_id"]) for h in hits], _HITS)]

        before = found.withColumnRenamed("benchmark_items", "__before")
        found = add_columns(before, text_column, kind, make)
        found = found.withColumn("benchmark_items", F.array_sort(F.concat("__before", "benchmark_items"))).drop("__before")
    return found
