"""Benchmark items in documents, against a comparison with every window."""

import random
from collections import Counter

from pyspark.sql import functions as F

from spindle.llm.decontaminate import SHINGLE_WORDS, SIMILARITY, find_benchmark_items


def shingles(words: list[str]) -> Counter:
    size = min(SHINGLE_WORDS, len(words))
    return Counter((size, *words[i : i + size]) for i in range(len(words) - size + 1))


def best_similarity(item: str, text: str) -> float:
    item, text = item.lower().split(), text.lower().split()
    own, best = shingles(item), 0.0
    if len(item) >= SHINGLE_WORDS and not own.keys() & shingles(text).keys():
        return best
    for start in range(1 - len(item), len(text)):
        here = shingles(text[max(start, 0) : start + len(item)])
        best = max(best, (own & here).total() / (own | here).total())
    return best


def test_every_window_that_is_similar_enough_is_found(spark, documents, sentence):
    # Made-up items, copied with words changed or left out at their start, middle or end.
    rng = random.Random(3)
    items = {i: sentence(rng.randint(15, 59)) for i in range(60)} | {60: "one two", 61: "a b " * 12}
    texts = {}
    for i, item in items.items():
        words = item.split()
        place, changed = rng.choice([0, 0, len(words) // 2, -3]), rng.randint(0, 3)
        copies = [words[:], words[changed:], words[: len(words) - changed]]
        copies[0][place : place + changed or None] = [f"new{n}" for n in range(changed)]
        for n, copy in enumerate(copies):
            around = [sentence(rng.choice([0, 9])) for _ in range(2)]
            texts[1000 * n + i] = " ".join([around[0], *copy, around[1]])
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = find_benchmark_items(documents(texts | {9000: None, 9001: ""}), benchmark)
    scores = {(r.doc_id, r.item_id): r.similarity for r in found.select("doc_id", F.inline("benchmark_items")).collect()}
    expected = {(d, i): s for d, t in texts.items() for i, item in items.items() if (s := best_similarity(item, t)) >= SIMILARITY}
    assert len(expected) > 100
    assert scores == expected
