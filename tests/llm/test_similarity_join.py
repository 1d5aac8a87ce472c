"""The similarity join against brute force over all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from spindle.llm.similarity_join import _compare_sketches, _likely, differing_bits, link_documents, one_per_group, sketch


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def brute_force(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def variants(sentence, count: int, seed: int) -> dict[int, str | None]:
    """Texts of many lengths, each with near copies that differ in one to several words."""
    rng = random.Random(seed)
    texts: list[str | None] = []
    while len(texts) < count:
        words = sentence(rng.choice([1, 2, 3, 5, 9, 17, 30, 60, 150, 400])).split()
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(["new", "other", "third"])
    rng.shuffle(texts)
    return dict(enumerate(texts)) | {count + 100: None, count + 101: "", count + 102: " \t\n", count + 103: "a B", count + 104: "A b"}


@pytest.mark.parametrize(("size", "percent", "seed"), [(4, 85, 1), (5, 80, 2)])
def test_groups_equal_brute_force(documents, sentence, size, percent, seed):
    texts = variants(sentence, 250, seed)
    rows = link_documents(documents(texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, size, percent)


def test_a_chain_of_links_is_one_group(documents, sentence):
    # Neighbours in the chain are similar, its two ends are not.
    words = sentence(100).split()
    texts = {}
    for i in range(12):
        texts[i] = " ".join(words)
        words[i * 8] = "changed"
    rows = link_documents(documents(texts), 4, 85).collect()
    assert {r.component_id for r in rows} == {0}
    assert brute_force({0: texts[0], 11: texts[11]}, 4, 85)[11][1] == 11


def test_sketches_never_exceed_the_true_difference():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a = np.unique(rng.integers(0, 1 << 62, 300).astype(np.uint64))
        b = np.union1d(a[rng.random(len(a)) < 0.9], rng.integers(0, 1 << 62, 20).astype(np.uint64))
        bits = np.bitwise_count(np.frombuffer(sketch(a), np.uint64) ^ np.frombuffer(sketch(b), np.uint64)).sum()
        assert bits <= len(np.setxor1d(a, b))


def test_fine_sketches_tell_large_sets_apart(spark):
    rng = np.random.default_rng(5)
    first = rng.integers(0, 1 << 62, 4050).astype(np.uint64)
    # A near copy that is just large enough for a longer sketch, and a set that shares a long passage only.
    sets = [first, np.append(first, rng.integers(0, 1 << 62, 60).astype(np.uint64)), np.append(first[:1500], rng.integers(0, 1 << 62, 2500).astype(np.uint64))]
    fine = [sketch(s, 1 << len(s).bit_length()) for s in sets]
    assert len(fine[0]) < len(fine[1])
    assert differing_bits(fine[0], fine[1]) <= 60
    # Short sketches of such large sets differ in too few bits to rule anything out.
    assert differing_bits(sketch(sets[0]), sketch(sets[2])) < 8050 * 20 // 180
    sketches = spark.createDataFrame([(k, len(s), bytearray(f)) for k, (s, f) in enumerate(zip(sets, fine))], "key long, n_shingles long, fine binary")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [(r.a, r.b) for r in _likely(pairs, sketches, 80).collect()] == [(0, 1)]


@pytest.mark.parametrize(("sets", "rows"), [(40, 2), (300, 300)])
def test_unrelated_sets_of_a_signature_are_compared_once(spark, sets, rows):
    rng = np.random.default_rng(4)
    shingles = [rng.integers(0, 1 << 62, 200).astype(np.uint64) for _ in range(sets)]
    shingles[5] = np.append(shingles[3][1:], np.uint64(7))
    filed = [(1, key, 200, key, bytearray(sketch(s))) for key, s in enumerate(shingles)]
    filed = spark.createDataFrame(filed, "signature long, key long, size int, component long, sketch binary").coalesce(1)
    near = _compare_sketches(filed, 85, closest=True).collect()
    assert {(r.key, r.b) for r in near if r.b is not None} == {(3, 5), (5, 3)}
    # Where not all pairs were compared, every set stays for the complete search.
    assert len(near) == rows
    assert [(r.a, r.b) for r in _compare_sketches(filed, 85, closest=False).collect()] == [(3, 5)]


def test_one_document_of_each_group_stays(spark, documents, sentence):
    text = sentence(60)
    texts = {1: text, 2: text, 3: text + " end", 4: sentence(60), 5: None, 6: "", 7: None}
    repeated = documents(texts).union(documents({4: texts[4], 5: None}))
    kept = one_per_group(repeated, 5, 80)
    assert kept.columns == repeated.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert len([i for i in ids if i <= 3]) == 1
    assert [i for i in ids if i > 3] == [4, 5, 6, 7]


def test_no_rows(documents, spark):
    empty = documents({1: "a"}).where("doc_id = 0")
    assert link_documents(empty, 4, 85).collect() == []
    assert one_per_group(empty, 5, 80).collect() == []
