"""A bigram language model of a whole corpus, and the likelihood of texts under it.

Smoothing is interpolated modified Kneser-Ney: a pair's count less a discount,
plus what the discounts leave over times the word's share of different
predecessors. Spark counts the pairs of all training texts. The counts are
kept in the shared folder as sorted arrays of hashes, one set per shard, which
the workers map into memory while they score texts: only the pages that are
looked up are read, and processes on one machine share them.

Words are told apart by 48 bits of their hash; among a billion different words
about two in a million share theirs with another.
"""

from __future__ import annotations

import mmap
import posixpath
import sys
import tempfile
import uuid
from dataclasses import dataclass
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.hashed_text import hashed_words, mix
from spindle.llm.tables import add_columns
from spindle.session import work_dir

START, END = np.uint64(1), np.uint64(2)
# Pairs that a task sums up before it sends them on, and bytes of text per shard of the model.
BUFFERED_PAIRS = 6_000_000
SHARD_BYTES = 24 << 20

_WORD = np.uint64((1 << 48) - 1)
_BUCKETS = 16  # leading bits of a 48-bit hash that choose a bucket


def _sum_by(keys: list[np.ndarray], *values: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Sum values over equal keys; keys come out ascending."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    keys = [k[order] for k in keys]
    if not len(order):
        return keys, [v[order] for v in values]
    new = np.concatenate(([True], np.any([k[1:] != k[:-1] for k in keys], axis=0)))
    first = np.flatnonzero(new)
    return [k[first] for k in keys], [np.add.reduceat(v[order], first) for v in values]


def _planes(values: np.ndarray, size: int) -> bytes:
    """Numbers byte by byte, all lowest bytes first; high bytes then compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _from_planes(data: memoryview, count: int, size: int) -> np.ndarray:
    result = np.zeros((count, 8), np.uint8)
    result[:, :size] = np.frombuffer(data, np.uint8, count * size).reshape(size, count).T
    return result.view("<u8").ravel()


def _pack(sizes: tuple[int, ...], *columns: np.ndarray) -> bytes:
    return b"".join(_planes(c, s) for c, s in zip(columns, sizes))


def _unpack(sizes: tuple[int, ...], blobs: pa.ChunkedArray) -> list[np.ndarray]:
    """The columns of packed tables of equal layout, one below the other."""
    parts = [[np.zeros(0, np.uint64)] for _ in sizes]
    for blob in blobs:
        data, at = memoryview(blob.as_buffer()), 0
        count = len(data) // sum(sizes)
        for part, size in zip(parts, sizes):
            part.append(_from_planes(data[at : at + count * size], count, size))
            at += count * size
    return [np.concatenate(p) for p in parts]


# Bytes of: context, word, count of a pair; word, predecessors, count, followers met once, twice, more often.
_PAIR, _STATS = (6, 6, 4), (6, 5, 5, 5, 5, 5)


def _shards(words: np.ndarray, shards: int) -> np.ndarray:
    return (mix(words) % np.uint64(shards)).astype(np.int64)


def _split(keys: np.ndarray, shards: int, sizes: tuple[int, ...], *columns: np.ndarray) -> pa.RecordBatch:
    own = _shards(keys, shards)
    order = np.argsort(own, kind="stable")
    bounds = np.searchsorted(own[order], np.arange(shards + 1))
    blobs = [_pack(sizes, *(c[order[a:b]] for c in columns)) for a, b in zip(bounds, bounds[1:]) if b > a]
    return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(np.diff(bounds)).astype(np.int32)), pa.array(blobs, pa.binary())], ["shard", "data"])


def token_rows(texts: pa.Array):
    """Chunks of texts as tokens: 48-bit words, each text between START and END, with its first token's place."""
    for words in hashed_words(texts):
        rows = words.last - words.first
        # Words keep clear of the two marks.
        tokens = np.full(len(words.hashes) + 2 * rows, START, np.uint64)
        firsts = words.bounds[:-1] + 2 * np.arange(rows)
        tokens[words.bounds[1:] + 2 * np.arange(rows) + 1] = END
        tokens[np.arange(len(words.hashes)) + 2 * words.rows() + 1] = np.maximum(words.hashes & _WORD, np.uint64(3))
        yield tokens, firsts


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(contexts * np.uint64(0x9E3779B97F4A7C15) + words) & _WORD


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array; a task that runs again replaces its file by the same one."""
    files, path = fs.FileSystem.from_uri(folder)
    part = posixpath.join(path, f"{uuid.uuid4().hex}.part")
    with files.open_output_stream(part) as out:
        np.lib.format.write_array(out, array, allow_pickle=False)
    files.move(part, posixpath.join(path, f"{name}.npy"))


def _save_table(folder: str, name: str, keys: np.ndarray, **columns: np.ndarray) -> None:
    """A sorted array of 48-bit hashes: where each bucket starts, and the hashes' other 32 bits."""
    order = np.argsort(keys)
    bucket = (keys[order] >> np.uint64(32)).astype(np.int64)
    _save(folder, f"{name}-starts", np.searchsorted(bucket, np.arange((1 << _BUCKETS) + 1)).astype(np.int64))
    _save(folder, f"{name}-keys", keys[order].astype(np.uint32))
    for column, values in columns.items():
        _save(folder, f"{name}-{column}", values[order])


@lru_cache(maxsize=None)
def _mapped(folder: str, name: str) -> np.ndarray:
    """An array mapped from the shared folder; from remote storage, through a nameless local copy."""
    files, path = fs.FileSystem.from_uri(folder)
    path = posixpath.join(path, f"{name}.npy")
    if isinstance(files, fs.LocalFileSystem):
        with open(path, "rb") as file:
            return _map_array(file)
    with tempfile.TemporaryFile() as copy, files.open_input_stream(path) as data:
        while block := data.read(1 << 24):
            copy.write(block)
        copy.flush()
        return _map_array(copy)


def _map_array(file: BinaryIO) -> np.ndarray:
    """Map a saved array that needs no open file afterwards, so a worker can use any number of them."""
    file.seek(0)
    np.lib.format.read_magic(file)
    shape, _, kind = np.lib.format.read_array_header_1_0(file)
    # Older Pythons keep a file open per map.
    closed = {"trackfd": False} if sys.version_info >= (3, 13) else {}
    data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, **closed)
    return np.frombuffer(data, kind, shape[0], file.tell())


def _find(folder: str, name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in a saved table, and whether it is there, by bisecting its bucket."""
    starts, stored = _mapped(folder, f"{name}-starts"), _mapped(folder, f"{name}-keys")
    if not len(stored):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    bucket, rest = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
    low, high = starts[bucket], starts[bucket + 1]
    ends = high
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = np.minimum((low + high) >> 1, len(stored) - 1)
        less = (stored[middle] < rest) & (low < high)
        low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(middle, high))
    at = np.minimum(low, len(stored) - 1)
    return at, (low < ends) & (stored[at] == rest)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its folder, shards, totals, and the discounts of pairs and of predecessor counts."""

    folder: str
    shards: int
    tokens: int
    types: int
    pairs: int
    discounts: tuple[float, float, float]
    lower_discounts: tuple[float, float, float]
    left_over: float


def modified_discounts(counts: list[int]) -> tuple[float, float, float]:
    """Discounts of things met once, twice and more often, from how many were met 1 to 4 times."""
    once, twice, thrice, often = counts
    ratio = once / max(once + 2 * twice, 1)
    values = [n - (n + 1) * ratio * b / a if a else n / 2 for n, a, b in ((1, once, twice), (2, twice, thrice), (3, thrice, often))]
    return tuple(float(np.clip(v, 0.05 * n, 0.99 * n)) for n, v in enumerate(values, 1))


def _often(values: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(values, 5).astype(np.int64), minlength=6)[1:5].tolist()


def train_language_model(texts: DataFrame, text_column: str = "text") -> LanguageModel:
    """Count all words and pairs of the texts; a null text counts as an empty one."""
    folder = work_dir(texts.sparkSession, "language-model")
    folder = folder if "://" in folder or not folder.startswith("file:") else folder.replace("file:", "file://", 1)
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    size = texts.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    shards = max(4, size // SHARD_BYTES)

    def count(batches):
        waiting, size = [], 0

        def summed():
            pairs = np.concatenate(waiting, axis=1)
            (contexts, words), (counts,) = _sum_by([pairs[0], pairs[1]], np.ones(pairs.shape[1], np.int64))
            # Dealt by both words, so the pairs of a frequent word are spread over all shards.
            return _split(_pair_keys(contexts, words), shards, _PAIR, contexts, words, counts)

        for batch in batches:
            for tokens, _ in token_rows(batch.column(0)):
                inside = np.flatnonzero(tokens[:-1] != END)
                waiting.append(np.stack([tokens[inside], tokens[inside + 1]]))
                size += len(inside)
                if size > BUFFERED_PAIRS:
                    yield summed()
                    waiting, size = [], 0
        if waiting:
            yield summed()

    def merge(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        """Save a shard's pairs and send on what they say about single words."""
        shard = key[0].as_py()
        (contexts, words), (counts,) = _sum_by(*(lambda c, w, n: ([c, w], n))(*_unpack(_PAIR, group["data"])))
        keys, once = _pair_keys(contexts, words), counts == 1
        _save_table(folder, f"once-{shard}", keys[once])
        _save_table(folder, f"more-{shard}", keys[~once], counts=counts[~once].astype(np.uint32))
        none, one = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
        (followed,), stats = _sum_by([contexts], counts.astype(np.int64), one * once, one * (counts == 2), one * (counts > 2))
        (following,), (before,) = _sum_by([words], one)
        none = [np.zeros(len(x), np.int64) for x in (followed, following)]
        columns = [np.concatenate(x) for x in ((followed, following), (none[0], before), *((s, none[1]) for s in stats))]
        batch = _split(columns[0], shards, _STATS, *columns)
        empty = pa.array([[]] * len(batch), pa.list_(pa.int64()))
        table = pa.table([batch["shard"], batch["data"], empty], ["shard", "data", "met"])
        own = pa.table([[shard], [b""], pa.array([_often(counts)], pa.list_(pa.int64()))], table.schema)
        return pa.concat_tables([table, own])

    def finish(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        """Save a shard's words with all that is known of them."""
        (words,), stats = _sum_by(*(lambda w, *s: ([w], *s))(*_unpack(_STATS, group["data"])))
        before, counts, once, twice, often = (s.astype(np.int64) for s in stats)
        _save_table(
            folder, f"words-{key[0].as_py()}", words, before=before, counts=counts, once=once.astype(np.uint32),
            twice=twice.astype(np.uint32), often=often.astype(np.uint32),
    )
        met = np.sum([[0] * 4, *(m for m in group["met"].to_pylist() if m)], axis=0).tolist()
        texts = int(counts[words == START].sum())
        used = before > 0
        row = [int(counts.sum()), int(used.sum()), int(before.sum()), met, _often(before[used]), int((before > 2).sum()), texts]
        return pa.table([pa.array([x]) for x in row], ["tokens", "types", "pairs", "met", "lower", "lower_often", "texts"])

    blobs = texts.select(text_column).mapInArrow(count, "shard int, data binary")
    merged = blobs.groupBy("shard").applyInArrow(merge, "shard int, data binary, met array<long>")
    kind = "tokens long, types long, pairs long, met array<long>, lower array<long>, lower_often long, texts long"
    rows = merged.groupBy("shard").applyInArrow(finish, kind).collect()
    total = {c: sum(r[c] for r in rows) for c in ("tokens", "types", "pairs", "lower_often")}
    met, lower = ([sum(r[c][i] for r in rows) for i in range(4)] for c in ("met", "lower"))
    discounts = modified_discounts(lower)
    left = discounts[0] * lower[0] + discounts[1] * lower[1] + discounts[2] * total["lower_often"]
    # Every token but START has a predecessor, and every one but END a follower, so the sums agree.
    return LanguageModel(
        folder, shards, total["tokens"], total["types"], total["pairs"], modified_discounts(met), discounts,
        left / total["pairs"] if total["pairs"] else 1.0,
    )


def _looked_up(model: LanguageModel, name: str, keys: np.ndarray, columns: tuple[str, ...]) -> np.ndarray:
    """Whether a saved table has each key, and its columns there; 0 where it is missing."""
    result = np.zeros((len(columns) + 1, len(keys)))
    shard = _shards(keys, model.shards)
    order = np.lexsort((keys, shard))
    bounds = np.searchsorted(shard[order], np.arange(model.shards + 1))
    for own, (first, last) in enumerate(zip(bounds, bounds[1:])):
        if last > first and _exists(model.folder, f"{name}-{own}"):
            rows = order[first:last]
            at, found = _find(model.folder, f"{name}-{own}", keys[rows])
            rows, at = rows[found], at[found]
            result[0, rows] = 1
            for i, column in enumerate(columns, 1):
                result[i, rows] = _mapped(model.folder, f"{name}-{own}-{column}")[at]
    return result


@lru_cache(maxsize=None)
def _exists(folder: str, name: str) -> bool:
    """A shard that no word fell into has no files."""
    files, path = fs.FileSystem.from_uri(folder)
    return files.get_file_info(posixpath.join(path, f"{name}-keys.npy")).type == fs.FileType.File


def _discounted(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.select([counts == 1, counts == 2], discounts[:2], discounts[2]), 0)


def score_tokens(model: LanguageModel, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token after the first: its log10 probability, its count in training, and the add-one log10 share."""
    distinct, place = np.unique(tokens, return_inverse=True)
    _, before, counts, once, twice, often = _looked_up(model, "words", distinct, ("before", "counts", "once", "twice", "often"))
    pairs, pair_place = np.unique(_pair_keys(tokens[:-1], tokens[1:]), return_inverse=True)
    together = _looked_up(model, "once", pairs, ())[0] + _looked_up(model, "more", pairs, ("counts",))[1]
    single = _discounted(before, model.lower_discounts) / max(model.pairs, 1) + model.left_over / (model.types + 1)
    a, b, c = model.discounts
    left = np.where(counts > 0, (a * once + b * twice + c * often) / np.maximum(counts, 1), 1)
    context, word = place[:-1], place[1:]
    share = _discounted(together[pair_place], model.discounts) / np.maximum(counts[context], 1)
    # As many texts end as start.
    counts[distinct == END] = counts[distinct == START]
    base = np.log10((counts + 1) / (model.tokens + model.types + 1))
    return np.log10(share + left[context] * single[word]), counts[word], base[word]


def score_texts(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add each whole text's likelihood; a null text counts as an empty one.

    ``n_tokens`` counts its words and one end, ``n_known`` those met in
    training; ``score`` is the model's log10 probability of the text and
    ``base_score`` that of single words counted with one added.
    """

    def make(texts):
        for tokens, firsts in token_rows(texts):
            logs, known, base = score_tokens(model, tokens)
            real = tokens[1:] != START
            sums = [np.concatenate(([0], np.cumsum(np.where(real, x, 0)))) for x in (real, known > 0, base, logs)]
            bounds = np.append(firsts, len(tokens) - 1)
            parts = [np.diff(s[bounds]) for s in sums]
            yield [pa.array(p.astype(np.int64 if i < 2 else float)) for i, p in enumerate(parts)]

    return add_columns(documents, text_column, "n_tokens long, n_known long, base_score double, score double", make)
