"""Operators that compare or cut texts: spans, benchmark items, licences, URLs, tokens."""

import math
import os
import random
import re
import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spindle.llm import licences
from spindle.llm.bpe import decode_ids, encode_texts
from spindle.llm.decontaminate import find_benchmark_items
from spindle.llm.licences import known_licences, scan_licences
from spindle.llm.repeated_spans import remove_repeated_spans
from spindle.llm.url_filter import Rule, judge_urls, split_letters

ODD_TEXTS = [None, "", " ", "\n\t", "a", "é" * 50, "word " * 3000, "x" * 20_000, "Ａ \u0000 b c", "It's 3.5%, isn't it?  [SEP]", "日本語のテキスト 😀👍🏽"]


def test_a_shared_passage_stays_at_its_first_place(documents, sentence):
    passage = " ".join(sentence(12) for _ in range(5))
    own = {i: (sentence(15), sentence(15)) for i in (3, 5, 9)}
    texts = {i: f"{a} {passage} {b}" for i, (a, b) in own.items()} | {20: sentence(80), 21: None, 22: ""}
    rows = {r.doc_id: r for r in remove_repeated_spans(documents(texts)).collect()}
    assert {i: rows[i].text for i in (3, 20, 21, 22)} == {i: texts[i] for i in (3, 20, 21, 22)}
    for i in (5, 9):
        assert rows[i].text == " ".join(own[i])
        assert rows[i].removed_words == 60


def test_a_passage_repeated_within_one_document_is_cut_once(documents, sentence):
    passage = " ".join(sentence(12) for _ in range(4))
    middle = " ".join(sentence(10) for _ in range(3))
    row = remove_repeated_spans(documents({1: f"{passage} {middle} {passage}"})).first()
    assert row.text.strip() == f"{passage} {middle}"
    assert row.removed_words == 48


def test_a_long_shared_passage_without_sentence_ends_is_found(documents, sentence):
    passage = sentence(200).rstrip(".").lower()
    rows = remove_repeated_spans(documents({1: f"{sentence(20)} {passage}", 2: f"{sentence(33)} {passage}"})).collect()
    assert {r.doc_id: r.removed_words > 120 for r in rows} == {1: False, 2: True}


def test_span_removal_keeps_clashing_columns_and_empty_tables(documents, sentence):
    table = documents({1: sentence(50)}).withColumns({"span": F.lit(1), "cuts": F.lit("x"), "start": F.lit(2), "first": F.lit(3)})
    assert remove_repeated_spans(table).first()["cuts"] == "x"
    assert remove_repeated_spans(table.where("false")).collect() == []


def test_benchmark_items_are_found_inside_documents(spark, documents, sentence):
    items = {1: sentence(30), 2: sentence(90), 3: sentence(8), 4: None, 5: ""}
    changed = items[2].split()
    changed[60] = "changed"
    texts = {
        1: f"{sentence(40)} {items[1]} {sentence(20)}",
        2: " ".join(changed),
        3: items[3].upper(),
        4: sentence(500),
        5: " ".join(items[1].split()[:12]),  # too little of the item
        6: None,
        7: "",
    }
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.benchmark_items] for r in find_benchmark_items(documents(texts), benchmark).collect()}
    assert found == {1: [1], 2: [2], 3: [3], 4: [], 5: [], 6: [], 7: []}
    clean = find_benchmark_items(documents(texts), benchmark.where("false"))
    assert clean.where("size(benchmark_items) > 0").count() == 0


@pytest.mark.parametrize("width", [30, 55, 72, 100, 10_000])
def test_licences_are_known_in_any_wrapping(documents, width):
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(licences.__file__).parent / "licence_texts").glob("*.txt"))}
    wrapped = ["\n\n".join(textwrap.fill(part, width, break_long_words=False) for part in re.split(r"\n\s*\n", t)) for t in texts.values()]
    # The same licence with made-up holders.
    mit = texts["MIT"].split("\n\n")
    held = ["\n\n".join(textwrap.fill(p, width) for p in [mit[0], "Copyright (c) 2031 The Longname Example Authors and Others", *mit[2:]])]
    table = documents(dict(enumerate(wrapped + held)))
    found = {r.doc_id: r.licence_id for r in scan_licences(table, known_licences(table.sparkSession)).collect()}
    assert [found[i] for i in range(len(found))] == [n.partition("~")[0] for n in texts] + ["MIT"]


def test_licences_of_odd_texts(documents):
    table = documents({1: None, 2: "", 3: "word " * 50_000, 4: "Released under the MIT License."})
    known = known_licences(table.sparkSession)
    assert scan_licences(table.where("false"), known).collect() == []
    rows = scan_licences(table.union(table.where("doc_id = 4")), known).collect()
    assert sorted((r.doc_id, r.licence_id) for r in rows) == [(1, None), (2, None), (3, None), (4, "MIT"), (4, "MIT")]


def test_licences_are_known_in_any_spelling(documents):
    notice = "Released under the MIT License."
    texts = {1: "released under the   mit LICENCE", 2: f"Some text.\n{notice}\nMore.", 3: "Copyright 2020 Me\n" + notice, 4: "MIT", 5: None, 6: ""}
    spark_table = documents(texts)
    rows = {r.doc_id: (r.licence_id, r.stated) for r in scan_licences(spark_table, known_licences(spark_table.sparkSession)).collect()}
    assert rows == {1: ("MIT", []), 2: (None, ["MIT"]), 3: ("MIT", ["MIT"]), 4: (None, []), 5: (None, []), 6: (None, [])}


def test_common_full_texts_are_known(documents):
    bsd = """Copyright (c) 2020, Me
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
%sTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    table = documents({1: bsd % "", 2: bsd % third})
    known = known_licences(table.sparkSession)
    assert {r.doc_id: r.licence_id for r in scan_licences(table, known).collect()} == {1: "BSD-2-Clause", 2: "BSD-3-Clause"}
    assert {"LGPL-2.1", "Artistic-1.0-Perl"} <= {r.licence_id for r in known.collect()}
    assert known.count() == known.select("digest").distinct().count()


def test_url_rules_and_words(spark):
    urls = {
        1: "http://Shop.Example.com/en/x?q=1",
        2: "https://www.example.com/en/",
        3: "http://a.net/es/1",
        4: "http://freecasinobets.org/win",
        5: "http://goodnews.org/story#top",
        6: None,
        7: "no-scheme.com/en/",
        8: "ftp://notexample.com",
    }
    rules = [Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]
    words = spark.createDataFrame([("free", 50), ("good", 60), ("news", 40), ("story", 30), ("win", 10)], "word string, count long")
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), words, rules).collect()}
    assert [(rows[i].rule, rows[i].verdict) for i in (1, 2, 3)] == [
        ("example.com/en/", "block"),
        ("www.example.com/en/", "allow"),
        ("net/es/", "block"),
    ]
    assert (rows[1].host, rows[1].path) == ("shop.example.com", "/en/x")
    assert (rows[4].verdict, rows[5].verdict) == ("block", "allow")
    assert [(rows[i].host, rows[i].path) for i in (5, 6, 7, 8)] == [("goodnews.org", "/story"), ("", ""), ("", ""), ("notexample.com", "")]
    assert all(rows[i].rule is None for i in (4, 5, 6, 7, 8))


def test_run_together_words_are_split():
    assert split_letters("freecasinobets", {"free": 50, "casino": 5, "bets": 5, "be": 40, "no": 90}, 191) == ["free", "casino", "bets"]
    assert split_letters("", {}, 1) == []


def test_splitting_finds_the_likeliest_of_all_splits():
    rng = random.Random(4)
    for _ in range(60):
        letters = "".join(rng.choices("abc", k=9))
        counts = {letters[i : i + rng.randint(1, 4)]: rng.randint(1, 50) for i in range(9)}
        total = sum(counts.values()) + 1

        def score(words):
            return sum(math.log(counts[w] / total) if w in counts else math.log(10 / total) - len(w) * math.log(10) for w in words)

        every = []
        for cuts in range(1 << 8):
            ends = [i + 1 for i in range(8) if cuts >> i & 1] + [9]
            every.append([letters[a:b] for a, b in zip([0, *ends], ends)])
        assert math.isclose(score(split_letters(letters, counts, total)), max(map(score, every)))


def test_rare_words_and_odd_urls_are_judged(spark):
    # Made-up hosts: "zorkgoods" is unwanted through a word that the caller names and that occurs once.
    urls = [(i, f"http://site{i}.org/{w}") for i, w in enumerate(["news", "story", "music", "maps"] * 20)]
    odd = [(100, "http://freezorkgoods.org/"), (101, None), (102, "http://1.2.3.4/"), (103, "http://a.org/" + "long" * 20_000), (103, "http://a.org/")]
    words = spark.createDataFrame([("free", 9), ("goods", 9)], "word string, count long")
    table = spark.createDataFrame(urls + odd, "page_id long, url string").withColumns({"score": F.lit("old"), "piece": F.lit(1), "n": F.lit(2)})
    judged = judge_urls(table, words, [], unwanted=["zork"])
    rows = judged.collect()
    assert [r.page_id for r in rows if r.verdict == "block"] == [100]
    assert len(rows) == len(urls) + len(odd) and {(r.piece, r.n) for r in rows} == {(1, 2)}
    assert judge_urls(table.where("false"), words.where("false"), []).collect() == []


def test_token_ids_equal_those_of_the_tokenizer_library(spark, documents, sentence):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    texts = dict(enumerate([*ODD_TEXTS, *(sentence(n) for n in (1, 5, 50))]))
    rows = decode_ids(encode_texts(documents(texts), path), path).collect()
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(row.token_ids) == ids, row.doc_id
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert len(rows) == len(texts)
