"""Substring deduplication over sliding spans of words.

Texts are cut into short pieces, and every run of pieces with enough words is
hashed. Where a run occurs more than once anywhere in the corpus, its words
stay at the first place (smallest document id, then position) and are removed
at all others.

A piece ends at a word that ends in ``.``, ``!`` or ``?``, and at the word with
the least hash of any ``CUT_WORDS`` in a row. So equal passages are cut alike
wherever they stand, and any of ``SPAN_WORDS + 4 * CUT_WORDS - 2`` words holds
a run that is found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.hashed_text import HashedWords, hashed_words, mix
from spindle.llm.tables import add_columns, membership_filter, split_rows, stored

# A span is the shortest run of pieces with at least so many words.
SPAN_WORDS = 20
CUT_WORDS = 8

_ENDINGS = np.zeros(256, bool)
_ENDINGS[[ord(c) for c in ".!?"]] = True
_FACTOR = 0xD1342543DE82EF95


def piece_ends(words: HashedWords) -> np.ndarray:
    """Whether each word of a chunk ends a piece."""
    ends = _ENDINGS[words.data[words.ends - 1]]
    if len(ends) >= CUT_WORDS:
        least = np.lib.stride_tricks.sliding_window_view(words.hashes, CUT_WORDS).argmin(1) + np.arange(len(ends) - CUT_WORDS + 1)
        rows = words.rows()
        ends[least[rows[: len(least)] == rows[CUT_WORDS - 1 :]]] = True
    last = words.bounds[1:][np.diff(words.bounds) > 0] - 1
    ends[last] = True
    return ends


def spans(words: HashedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chunk's spans: hash, first word and end (exclusive), in text order."""
    ends = piece_ends(words)
    stops = np.flatnonzero(ends) + 1
    if not len(stops):
        return np.zeros(0, np.uint64), stops, stops
    # A line's first word starts a span too, so that repeated lines go whole.
    lines = np.concatenate(([0], np.cumsum(words.data == ord("\n"))))
    ends[:-1] |= lines[words.starts[1:]] > lines[words.ends[:-1]]
    starts = np.concatenate(([0], np.flatnonzero(ends[:-1]) + 1))
    # The run from each start ends at the first piece end that makes it long enough.
    last = np.searchsorted(stops, starts + SPAN_WORDS)
    runs = starts[last < len(stops)] << 32 | stops[last[last < len(stops)]]
    # The run to each sentence end starts as late as it can, so that repeated sentences go whole.
    closes = np.flatnonzero(_ENDINGS[words.data[words.ends - 1]]) + 1
    latest = np.searchsorted(starts, closes - SPAN_WORDS, side="right") - 1
    runs = np.unique(np.concatenate([runs, starts[latest[latest >= 0]] << 32 | closes[latest >= 0]]))
    starts, ends = runs >> 32, runs & 0xFFFFFFFF
    inside = ends <= np.repeat(words.bounds[1:], np.diff(words.bounds))[starts]
    starts, ends = starts[inside], ends[inside]
    powers = np.full(len(words.hashes) + 1, _FACTOR, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    # A run's hash: its words as digits of a number, modulo 2^64.
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    inverse = np.full(len(sums), pow(_FACTOR, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    np.cumsum(words.hashes * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * np.cumprod(inverse)[starts] + (ends - starts).astype(np.uint64)), starts, ends


def _span_rows(documents: DataFrame, text_column: str, keep=None) -> DataFrame:
    """One row per span: ``span``, the document's ``__id`` and ``__row``, ``start`` and ``end`` in words."""

    def find(batches):
        for batch in batches:
            for words in hashed_words(batch.column(2)):
                hashes, starts, ends = spans(words)
                hashes = hashes.view(np.int64)
                if keep is not None:
                    known = keep(hashes)
                    hashes, starts, ends = hashes[known], starts[known], ends[known]
                own = np.searchsorted(words.bounds, starts, side="right") - 1
                first = words.bounds[own]
                rows = pa.array(own + words.first)
                places = [pa.array((x - first).astype(np.int32)) for x in (starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), batch.column(0).take(rows), batch.column(1).take(rows), *places],
                    ["span", "__id", "__row", "start", "end"],
                )

    kind = documents.schema["__id"].dataType.simpleString()
    return documents.select("__id", "__row", text_column).mapInArrow(find, f"span long, __id {kind}, __row long, start int, end int")


def remove_repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word that a repeated span covers, but for the span's first place.

    Keeps all rows and columns and adds ``removed_words``. Untouched texts stay
    as they are, null ones too; in others the kept words follow each other
    with their own white space. Of exact copies, all but one lose their spans.
    Rows that agree in id and text count as one document and are treated alike.
    An ``n_chars`` column, if there is one, is brought up to date.
    """
    keyed = documents.withColumns({"__id": F.col(id_column), "__row": F.xxhash64(F.col(id_column), F.col(text_column))})
    place = F.struct("__id", "__row", "start")
    every = _span_rows(keyed, text_column)
    repeated = every.groupBy("span").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    repeated = stored(repeated.select("span", F.col("first.__row").alias("first_row"), F.col("first.start").alias("first_start")), "spans")
    occurrences = _span_rows(keyed, text_column, membership_filter(repeated, "span")).join(repeated, "span")
    later = occurrences.where("__row != first_row or start != first_start")
    # A document's own spans are at most two for each of its words.
    cuts = later.groupBy("__row").agg(F.collect_set(F.struct("start", "end")).alias("__cuts"))
    cuts = stored(cuts, "cuts")
    touched, same = split_rows(keyed, "__row", membership_filter(cuts, "__row"))
    same = same.withColumn("removed_words", F.lit(0))
    joined = touched.join(cuts, "__row", "left")

    def cut(rows):
        texts, ranges = rows.field(0), rows.field(1)
        for words in hashed_words(texts):
            kept, removed = [], []
            for row in range(words.last - words.first):
                text, gone = texts[words.first + row], ranges[words.first + row].as_py()
                if gone:
                    covered = np.zeros(words.bounds[row + 1] - words.bounds[row] + 1, np.int64)
                    np.add.at(covered, [c["start"] for c in gone], 1)
                    np.add.at(covered, [c["end"] for c in gone], -1)
                    covered = np.cumsum(covered)[:-1] > 0
                    # A word goes with the white space behind it.
                    begins = np.append(words.starts[words.bounds[row] : words.bounds[row + 1]], words.text_starts[row + 1])
                    mask = np.repeat(~covered, np.diff(begins))
                    data = words.data[begins[0] : begins[-1]][mask]
                    kept.append(words.data[words.text_starts[row] : begins[0]].tobytes() + data.tobytes())
                    removed.append(int(covered.sum()))
                else:
                    kept.append(text.as_py().encode() if text.is_valid else None)
                    removed.append(0)
            yield [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed, pa.int32())]

    source = joined.withColumn("__cut", F.struct(F.col(text_column).alias("text"), "__cuts")).drop("__cuts")
    changed = add_columns(source, "__cut", f"`{text_column}` string, removed_words int", cut).drop("__cut")
    result = same.unionByName(changed)
    if "n_chars" in documents.columns:
        result = result.withColumn("n_chars", F.length(text_column).cast(documents.schema["n_chars"].dataType))
    return result.select(*documents.columns, "removed_words")
