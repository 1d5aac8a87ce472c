"""Licence scans: texts that are, word for word, a known licence or licence notice.

Texts are reduced to a canonical form that ignores what licence copies differ
in: letter case, punctuation, white space, copyright lines, and equivalent
spellings. Equal canonical texts have equal SHA-256 digests, so finding the
licences among any number of texts is a hash join.

Where a copyright notice ends depends on how the text is wrapped. Each text
therefore has a second digest with its notices left in: it knows a licence in
any wrapping, the first one knows it with any copyright holder.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence-matching guidelines treat as the same word.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "organisation": "organization",
    "favour": "favor",
    "https:": "http:",
}

# Short notices by which a text states its licence, besides the full texts in licence_texts/.
NOTICES = {
    "MIT": ["Released under the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}


# A line that names a year or holder after "copyright" or its sign, with up to three short lines that end its
# paragraph; or a line that reserves all rights.
COPYRIGHT_NOTICE = (
    r"(?m)^[ \t/*#-]*(?:(?:copyright|\(c\)|©)[ \t]*(?:\(c\)|©|[\d\[<,]).*(?:(?:\n[^\n]{1,45}){1,3}(?=\n[ \t]*\n))?"
    r"|all rights reserved\.?[ \t]*)$"
)


def canonical_lines(text: Column, notices: bool = False) -> Column:
    """The text in canonical spelling, still in lines; copyright notices become empty unless ``notices``."""
    text = F.lower(text)
    if not notices:
        text = F.regexp_replace(text, F.lit(COPYRIGHT_NOTICE), F.lit(""))
    # A word that was broken at its hyphen.
    text = F.when(F.contains(text, F.lit("-\n")), F.regexp_replace(text, r"(?<=\p{L}-)\n[ \t]*(?=\p{L})", "")).otherwise(text)
    for spelling, word in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(word))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def digest(canonical: Column) -> Column:
    """SHA-256 of canonical text with its white space collapsed; NULL if no word is left."""
    text = F.trim(F.regexp_replace(canonical, r"\s+", " "))
    return F.when(text != "", F.sha2(text, 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """Digests of the known licences and notices: ``licence_id``, ``digest``.

    A full text counts with and without its first line, the licence's name.
    What follows ``~`` in a file's name tells wordings of one licence apart.
    """
    rows = [(licence, notice) for licence, notices in NOTICES.items() for notice in notices]
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8").strip()
        licence = path.stem.partition("~")[0]
        rows += [(licence, text), (licence, text.partition("\n")[2])]
    texts = spark.createDataFrame(rows, "licence_id string, text string")
    digests = F.array(*[digest(canonical_lines(F.col("text"), notices)) for notices in (False, True)])
    return texts.select("licence_id", F.explode(digests).alias("digest")).distinct()


def scan_licences(documents: DataFrame, licences: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The known licences that each document consists of or states in a line.

    Returns one row per document row: its id, ``digest`` (of the whole
    canonical text; NULL for null texts and texts without words), ``licence_id``
    (the licence that the whole text is, else NULL) and ``stated`` (licences
    that single lines are, sorted; empty if none). ``licences`` holds
    ``licence_id`` and ``digest``, each digest once.
    """
    row = F.xxhash64(F.col(id_column), F.col(text_column)).alias("row")
    lines = documents.select(F.col(id_column).alias("id"), row, canonical_lines(F.col(text_column)).alias("canonical"))
    # Few texts have notices; without them both digests are the same.
    may_have = F.col(text_column).rlike(r"(?i)copyright|\(c\)|©|all rights reserved")
    wrapped = F.when(may_have, digest(canonical_lines(F.col(text_column), notices=True))).alias("with_notices")
    whole = documents.select(F.col(id_column).alias("id"), row, digest(canonical_lines(F.col(text_column))).alias("digest"), wrapped)
    whole = whole.join(licences, "digest", "left").join(licences.toDF("other_id", "with_notices"), "with_notices", "left")
    whole = whole.select("id", "row", "digest", F.coalesce("licence_id", "other_id").alias("licence_id"))
    stated = (
        lines.where(F.instr("canonical", "\n") > 0)
        .select("row", F.explode(F.split("canonical", "\n")).alias("line"))
        .where(F.length("line") > 1)
        .select("row", digest(F.col("line")).alias("digest"))
        .join(licences, "digest")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("licence_id")).alias("stated"))
    )
    return whole.join(stated, "row", "left").select(
        F.col("id").alias(id_column), "digest", "licence_id", F.coalesce("stated", F.array().cast("array<string>")).alias("stated")
    )
