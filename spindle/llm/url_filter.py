"""URL filters: policy rules first, then a word model of hosts and paths.

Host names run words together ("freecasinobets"). A unigram model splits them
into the likeliest words (Viterbi), and multinomial naive Bayes scores the
words of host and path.

URLs share most of their pieces (runs of letters), so each different piece is
split and scored once, and URLs add up the scores of theirs. Words and pieces
stay in tables that are joined, however many there are: no word is too rare to
count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.tables import add_columns, join_groups, stored

# Words that mark a host as unwanted unless a caller names others; their hosts are the examples of the "block" class.
UNWANTED_WORDS = (
    "adult bet bets betting bingo casino escort farm gambling hentai jackpot nude pills poker porn roulette sex slots spam "
    "viagra warez xxx"
).split()
# Longest word that is looked for inside a longer piece.
LONGEST_PART = 24
# Letters per piece; a longer run of letters, which no real host has, makes several pieces.
PIECE_LETTERS = 256


@dataclass(frozen=True)
class Rule:
    """Allow or block a host and its subdomains where the path starts with the rule's."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The parts of a URL after its first ``://``; both empty if it is NULL or has none.

    The host ends at ``/``, ``?`` or ``#`` and has A-Z lower-cased; the path
    ends at ``?`` or ``#``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The text and verdict of the longest rule that fits; NULLs if none does."""
    ordered = sorted(rules, key=lambda r: (-len(str(r)), str(r)))

    def pick(value) -> Column:
        cases = [
            F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)), F.lit(value(r)))
            for r in ordered
        ]
        return F.coalesce(*cases, F.lit(None).cast("string"))

    return pick(str), pick(lambda r: r.verdict)


def count_words(texts: DataFrame, column: str) -> DataFrame:
    """All words of letters in HTML or plain texts with their counts: ``word``, ``count``."""
    visible = F.regexp_replace(F.lower(F.col(column)), r"<[^>]*>", " ")
    words = texts.select(F.explode(F.split(visible, r"[^\p{L}]+")).alias("word"))
    return words.where("word != ''").groupBy("word").count()


def split_letters(letters: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest sequence of words that spell ``letters``.

    ``counts`` holds the known words among its parts, ``total`` counts all
    words. An unknown part scores lower with each letter, so known words win;
    among equals the later, shorter last word does.
    """
    if len(letters) > LONGEST_PART and letters in counts:
        return [letters]
    scores = {word: math.log(count / total) for word, count in counts.items()}
    unknown = [math.log(10 / total) - size * math.log(10) for size in range(LONGEST_PART + 1)]
    best, last = [0.0], [0]
    for end in range(1, len(letters) + 1):
        score, start = max(
            (best[start] + scores.get(letters[start:end], unknown[end - start]), start) for start in range(max(0, end - LONGEST_PART), end)
        )
        best.append(score)
        last.append(start)
    words, end = [], len(letters)
    while end:
        words.append(letters[last[end] : end])
        end = last[end]
    return words[::-1]


def split_pieces(pieces: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``words`` to each different ``piece``; those of pieces marked ``host:`` keep the mark."""
    total = (vocabulary.agg(F.sum("count")).first()[0] or 0) + 1
    letters = F.regexp_replace("piece", "^host:", "")
    starts = pieces.select("piece", letters.alias("letters")).withColumn("start", F.explode(F.sequence(F.lit(1), F.length("letters"))))
    longest = F.least(F.lit(LONGEST_PART), F.length("letters") - F.col("start") + 1)
    parts = starts.withColumn("size", F.explode(F.sequence(F.lit(1), longest)))
    parts = parts.select("piece", F.col("letters").substr(F.col("start"), F.col("size")).alias("word"))
    whole = pieces.select("piece", letters.alias("word")).where(F.length("word") > LONGEST_PART)
    known = parts.union(whole).join(vocabulary, "word").groupBy("piece").agg(F.collect_set(F.struct("word", "count")).alias("known"))

    def make(rows):
        split = []
        for row in rows.to_pylist():
            mark, _, letters = row["piece"].rpartition(":")
            counts = {k["word"]: k["count"] for k in row["known"] or []}
            split.append([f"{mark}:{w}" if mark else w for w in split_letters(letters, counts, total)])
        yield [pa.array(split, pa.list_(pa.string()))]

    joined = pieces.join(known, "piece", "left").withColumn("known", F.struct("piece", "known"))
    return add_columns(joined, "known", "words array<string>", make).drop("known")


def _log_odds(words: int, bad: int, good: int) -> Column:
    """A word's log odds of the unwanted class, given the number of different words and both classes' sizes.

    Each class starts with as many uses as there are words, dealt by the
    words' shares of both classes together. Dealt evenly, they would make every
    rare word speak for the smaller class.
    """
    start = (F.col("bad") + F.col("good")) / F.lit(bad + good) * words
    return F.log((F.col("bad") + start) / F.lit(bad + words)) - F.log((F.col("good") + start) / F.lit(good + words))


def score_pieces(urls: DataFrame, pieces: DataFrame, split: DataFrame, unwanted: Iterable[str]) -> tuple[float, DataFrame | None]:
    """Multinomial naive Bayes: the log odds of the unwanted class before any word, and each piece's ``score``.

    URLs with an ``unwanted`` word in their host are the examples of that
    class, all others those of the other one. If a class has no example,
    there are no scores and nothing is unwanted.
    """
    marked = F.exists("words", lambda w: w.isin([f"host:{w}" for w in unwanted]))
    found = join_groups(pieces, split.select("piece", "n", marked.alias("bad")), "piece", "n")
    examples = stored(found.groupBy("row").agg(F.bool_or("bad").alias("bad")), "examples")
    bad_urls, good_urls = examples.where("bad").count(), urls.count()
    good_urls -= bad_urls
    if not bad_urls or not good_urls:
        return -1.0, None
    tallies = pieces.join(examples, "row").groupBy("piece").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    uses = split.join(tallies, "piece").select(F.explode("words").alias("word"), "bad", "good")
    words = uses.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("pieces"))
    words = stored(words, "words")
    size, bad, good = words.agg(F.count("*"), F.sum("bad"), F.sum("good")).first()
    scores = words.select("word", "pieces", _log_odds(size, bad, good).alias("score"))
    scored = join_groups(split.select("piece", "n", F.explode("words").alias("word")), scores, "word", "pieces")
    return math.log(bad_urls / good_urls), stored(scored.groupBy("piece", "n").agg(F.sum("score").alias("score")), "scores")


def judge_urls(
    urls: DataFrame, vocabulary: DataFrame, rules: list[Rule], url_column: str = "url", unwanted: Iterable[str] = UNWANTED_WORDS
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to every row.

    The longest fitting rule decides; without one, naive Bayes does: ``score``
    is its log odds that the URL is unwanted, and above 0 it is blocked. A URL
    without letters in host and path is judged by the share of unwanted URLs
    alone. ``vocabulary`` has the words of the language with their counts, each
    once (see ``count_words``). New columns take the place of old ones with
    the same names.
    """
    unwanted = list(unwanted)
    host, path = host_and_path(F.col(url_column))
    numbered = urls.withColumns({"host": host, "path": path, "__row": F.monotonically_increasing_id()})
    numbered = stored(numbered, "urls")

    def letters(column: str, mark: str) -> Column:
        found = F.regexp_extract_all(F.lower(F.col(column)), F.lit(rf"\p{{L}}{{1,{PIECE_LETTERS}}}"), F.lit(0))
        return F.transform(found, lambda x: F.concat(F.lit(mark), x))

    # Once per URL, or a single long one could outweigh all others of its class.
    both = F.array_distinct(F.concat(letters("host", "host:"), letters("path", "")))
    pieces = stored(numbered.select(F.col("__row").alias("row"), F.explode(both).alias("piece")), "pieces")
    extra = urls.sparkSession.createDataFrame([(w, 1) for w in unwanted], "word string, count long")
    known = stored(vocabulary.select("word", "count").union(extra).groupBy("word").agg(F.max("count").alias("count")), "vocabulary")
    split = stored(split_pieces(pieces.groupBy("piece").agg(F.count("*").alias("n")), known), "split")
    prior, scores = score_pieces(numbered, pieces, split, unwanted)
    if scores is None:
        judged = numbered.withColumn("score", F.lit(prior))
    else:
        sums = join_groups(pieces, scores, "piece", "n").groupBy(F.col("row").alias("__row")).agg(F.sum("score").alias("__sum"))
        judged = numbered.join(sums, "__row", "left").withColumn("score", prior + F.coalesce("__sum", F.lit(0.0))).drop("__sum")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.withColumns({"rule": rule, "verdict": F.coalesce(verdict, learned)}).drop("__row")
