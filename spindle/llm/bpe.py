"""Byte-pair encoding of texts with a public word-end vocabulary, and decoding.

Reads the JSON vocabulary file of a BPE tokenizer with word ends: texts are
brought to composed (NFC) lower-case form, split into words, and each word's
bytes are merged by rank. Only the ranks come from the file; nothing is
trained. Words repeat, so a worker keeps the ids of recent words.

A short word is merged in one contiguous array of adjacent ranks: find the
smallest, join its two parts, refresh the ranks of the neighbours, repeat.
Long words go through a heap, as scanning them would take quadratic time.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from spindle.llm.hashed_text import chunk_rows
from spindle.llm.tables import add_columns

# How the vocabulary's words are split off inside text without white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Longest word, in bytes, that is merged by scanning.
SCANNED_BYTES = 128
# Words whose ids a worker keeps; then it starts afresh.
KEPT_WORDS = 100_000

_NO_RANK = 1 << 62


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class MergeRanks:
    """Merge ranks of pairs of ids, looked up for whole arrays.

    A hash table in three layers: a pair that finds its slot taken moves on to
    the next layer. One integer holds a merge's rank and the joined part's id.
    Each layer has about four times as many slots as it has pairs to place.
    """

    def __init__(self, merges: dict[int, int]):
        keys, values = np.array(list(merges), np.uint64), np.array(list(merges.values()), np.int64)
        self.layers = []
        while len(keys):
            factor, bits = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.layers)), len(keys).bit_length() + 2
            shift = np.uint64(64 - bits)
            slots = keys * factor >> shift
            table_keys, table_values = np.zeros(1 << bits, np.uint64), np.full(1 << bits, _NO_RANK)
            _, first = np.unique(slots, return_index=True)
            table_keys[slots[first]], table_values[slots[first]] = keys[first], values[first]
            self.layers.append((factor, shift, table_keys, table_values))
            keys, values = np.delete(keys, first), np.delete(values, first)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        ranks = np.full(keys.shape, _NO_RANK)
        for factor, shift, table_keys, table_values in self.layers:
            slots = keys * factor >> shift
            np.copyto(ranks, table_values[slots], where=table_keys[slots] == keys)
        return ranks


class WordTokenizer:
    """A vocabulary's merge ranks and tokens, applied to texts."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], np.int32)
        self.last = np.array([ids[s + end] for s in symbols], np.int32)
        self.merges = {
            ids[left] << 32 | ids[right]: rank << 32 | ids[left + right] for rank, (left, right) in enumerate(model["merges"])
        }
        self.ranks = MergeRanks(self.merges)
        special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.special = {text: np.int32(i).tobytes() for text, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        tokens = {i: t for t, i in (ids | special).items()}
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])
        self.words: dict[str, bytes] = {}
        self.word_pattern = regex.compile(WORD_PATTERN)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as packed 32-bit integers."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        # Runs of each text without white space; a special token stands as itself between them.
        runs = [
            self._runs(text)
            if "<|" not in text
            else [r for i, part in enumerate(self.special_pattern.split(text)) for r in ([part] if i % 2 else self._runs(part))]
            for text in texts
        ]
        self._learn(set().union(*runs).difference(self.words))
        return [b"".join(map(self.words.__getitem__, text)) for text in runs]

    def _runs(self, text: str) -> list[str]:
        # Letters are lower-cased one by one, so a sigma has no special form at a word's end.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also splits at four control characters that aren't white space.
        return [r for r in regex.split(r"\s+", text) if r] if re.search("[\x1c-\x1f]", text) else text.split()

    def _learn(self, runs: set[str]) -> None:
        """Encode runs of text that aren't known yet."""
        known = self.words
        split = {r: self.word_pattern.findall(r) for r in runs if not r.isalpha() and r not in self.special}
        words = {r for r in runs if r.isalpha()}.union(*split.values()).difference(known)
        coded = sorted(((w, w.encode("utf-8", "surrogatepass")) for w in words), key=lambda x: len(x[1]))
        short = [x for x in coded if len(x[1]) <= SCANNED_BYTES]
        for first in range(0, len(short), 4096):
            block = short[first : first + 4096]
            known.update(zip((w for w, _ in block), self.merge_short([b for _, b in block])))
        for word, data in coded[len(short) :]:
            known[word] = self.merge_long(data)
        known.update(self.special)
        known.update((run, b"".join(map(known.__getitem__, parts))) for run, parts in split.items())

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Encode words by scanning their ranks: one matrix row a word, one merge a word and step."""
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max())
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        none = len(self.tokens)  # stands behind a word's last part; no merge has it
        parts = np.where(np.arange(width) < lengths[:, None], self.inner[data], none)
        parts[np.arange(len(words)), lengths - 1] = self.last[data[np.arange(len(words)), lengths - 1]]
        parts = np.column_stack([parts, np.full(len(words), none)])
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        result, row = [b""] * len(words), np.arange(len(words))
        while True:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(row)), at]
            done = best == _NO_RANK
            if done.any():
                for i, size, left in zip(row[done], lengths[row[done]], parts[done].astype(np.int32)):
                    result[i] = left[:size].tobytes()
                row, parts, ranks, at, best = (x[~done] for x in (row, parts, ranks, at, best))
                if not len(row):
                    return result
            every = np.arange(len(row))
            lengths[row] -= 1
            parts[every, at] = joined = best & 0xFFFFFFFF
            kept = np.ones(parts.shape, bool)
            kept[every, at + 1] = False
            parts = parts[kept].reshape(len(row), parts.shape[1] - 1)
            kept = np.ones(ranks.shape, bool)
            kept[every, at] = False
            ranks = ranks[kept].reshape(len(row), ranks.shape[1] - 1)
            ranks[every, at] = self.ranks(joined, parts[every, at + 1])
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self.ranks(parts[inner, at[inner] - 1], joined[inner])

    def merge_long(self, word: bytes) -> bytes:
        """The same merges through a heap of (rank, position) over linked parts."""
        parts = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        size = len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            right = after[left]
            if right < size and (found := self.merges.get(parts[left] << 32 | parts[right])):
                heapq.heappush(heap, (found, left, parts[left], parts[right]))

        for left in range(size - 1):
            offer(left)
        while heap:
            found, left, a, b = heapq.heappop(heap)
            right = after[left]
            if parts[left] != a or right >= size or parts[right] != b:
                continue  # one of the two has been merged meanwhile
            parts[left], parts[right] = found & 0xFFFFFFFF, -1
            after[left] = after[right]
            if after[right] < size:
                before[after[right]] = left
            if before[left] >= 0:
                offer(before[left])
            offer(left)
        return np.array([p for p in parts if p >= 0], np.int32).tobytes()


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    return WordTokenizer(json.loads(vocabulary))


def _list_parts(column: pa.Array, bytes_of: pa.Array, limit: int = 1 << 21):
    lengths = np.asarray(pc.fill_null(pc.binary_length(bytes_of), 0), np.int64)
    for first, last in chunk_rows(np.concatenate(([0], np.cumsum(lengths))), limit):
        yield column.slice(first, last - first)


def _joined_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """Each array's tokens joined by spaces; ids outside the vocabulary stand for empty text."""
    flat = ids.flatten()
    known = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(tokens))), flat, None)
    bounds = np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(ids), np.int64))))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pc.fill_null(tokens.take(known), "")), " ")


def encode_texts(df: DataFrame, vocabulary_file: str, text_column: str = "text", decode: bool = False) -> DataFrame:
    """Add ``token_ids`` (array of int), the whole text's ids; a null text counts as empty.

    With ``decode`` also add ``decoded``, the text that the ids stand for: one
    pass then does both, with one vocabulary in memory. ``vocabulary_file`` is
    read once, on the driver, and sent to the workers.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_text(encoding="utf-8"))

    def make(texts):
        tokenizer = _tokenizer(vocabulary.value)
        for part in _list_parts(texts, texts):
            ids = tokenizer.encode([text or "" for text in part.to_pylist()])
            bounds = np.concatenate(([0], np.cumsum([len(i) // 4 for i in ids]))).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield [found, _joined_tokens(found, tokenizer.tokens)] if decode else [found]

    return add_columns(df, text_column, "token_ids array<int>" + ", decoded string" * decode, make)


def decode_ids(df: DataFrame, vocabulary_file: str, ids_column: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the tokens of an id array, special ones included, joined by spaces.

    Null arrays and ids outside the vocabulary give empty text.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_text(encoding="utf-8"))

    def make(ids):
        tokens = _tokenizer(vocabulary.value).tokens
        ids = pc.fill_null(ids, pa.scalar([], ids.type))
        lengths = np.asarray(pc.list_value_length(ids), np.int64)
        for first, last in chunk_rows(np.concatenate(([0], np.cumsum(lengths))), 1 << 20):
            yield [_joined_tokens(ids.slice(first, last - first), tokens)]

    return add_columns(df, ids_column, "decoded string", make)
