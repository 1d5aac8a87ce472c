"""Shards of equal size over a k-d tree."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from spindle.llm.sharding import assign_shards, shards_for, write_shards

SCHEMA = "doc_id long, text string, lang string, length double, shard int"


def made_up_rows(count: int, seed: int) -> list[tuple]:
    """Rows of which a third share one language, length and text."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = "copy" if i % 3 == 0 else "w" * rng.choice([0, 1, 40, 300, rng.randint(1, 2000)])
        rows.append((i, words, "en" if i % 3 == 0 else rng.choice(["de", "fr", None]), float(len(words)), 7))
    return rows


@pytest.mark.parametrize("shards", [1, 2, 7, 16])
def test_every_document_gets_a_place_and_sizes_are_equal(spark, shards):
    rows = made_up_rows(900, shards)
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), ["lang", "length"], shards).collect()
    texts = {r[0]: r[1] for r in rows}
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert all(r.size == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in found)
    by_shard: dict[int, list] = {s: [] for s in range(shards)}
    for r in found:
        by_shard[r.shard].append(r)
    for members in by_shard.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    sizes = [sum(r.size for r in members) for members in by_shard.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in found)


def test_a_shard_holds_documents_that_are_alike(spark):
    rows = [(i, "text", ["de", "en"][i % 2], 1.0, 0) for i in range(200)]
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), ["lang", "length"], 2).collect()
    assert {len({r.doc_id % 2 for r in found if r.shard == s}) for s in (0, 1)} == {1}


def test_odd_rows_count_like_any_other(spark):
    rows = [(1, None, None, None, 0), (1, None, None, None, 0), (None, "ü", "en", float("nan"), 0), (2, "", "en", 5.0, 0), (3, "x" * 100_000, "en", 5.0, 0)]
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), ["lang", "length"], 3).collect()
    assert sorted(r.size for r in found) == [1, 1, 1, 3, 100_001]
    assert len({(r.shard, r.slot) for r in found}) == 5


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert assign_shards(empty, ["lang", "length"], 4).collect() == []
    assert shards_for(empty, 100) == 1


def test_shards_are_written_whole_and_in_order(spark, tmp_path):
    documents = spark.createDataFrame(made_up_rows(100, 3), SCHEMA).drop("shard")
    shards = shards_for(documents, 10_000)
    assert shards == -(-sum(len(r[1]) + 1 for r in made_up_rows(100, 3)) // 10_000)
    assigned = assign_shards(documents, ["lang", "length"], shards)
    write_shards(documents, assigned, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.select(*documents.columns).exceptAll(documents).isEmpty() and written.count() == 100
    assert written.select(F.count_distinct("shard")).first()[0] == shards
