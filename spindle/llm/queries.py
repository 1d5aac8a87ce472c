"""The operators applied to a folder's tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm import bpe, decontaminate, language_model, licences, repeated_spans, sharding, similarity_join, toxicity, url_filter, vector_codes, vector_search
from spindle.llm.samples import labelled_sample
from spindle.llm.tables import join_groups, stored
from spindle.llm.url_filter import Rule

# The URL policy: unwanted sections of some hosts, and hosts that are always welcome.
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
# Share of documents whose labels the toxicity model never sees.
TOXIC_SCORE = 0.3


# Rows that a Python worker gets at once; texts can be long.
BATCH_ROWS = 1000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, and the session set to pass its rows to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the tokenizer folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each crawled page's URL allowed or blocked, by policy rule or else by its words."""
    pages = table(spark, folder, "pages")
    words = url_filter.count_words(pages, "html")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), words, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic; a quarter of the labels is held out."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    sample = labelled_sample(documents, table(spark, folder, "labels"), "toxic", toxicity.SAMPLE_ROWS, ~held_out)
    terms, model = toxicity.fit_toxicity(sample, label_column="label_toxic")
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), terms, model)
    predicted = F.when(F.col("score") >= TOXIC_SCORE, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The known licence that each document is or that its lines state."""
    return licences.scan_licences(table(spark, folder, "documents"), licences.known_licences(spark))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded and decoded: token count and digests of ids and decoded text."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return encoded_and_decoded(documents).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def encoded_and_decoded(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by its token ids, their number, and digests of the ids and of the text they decode to."""
    decoded = bpe.encode_texts(documents, vocabulary_file(), decode=True).drop("text")
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return decoded.withColumns(digests).drop("decoded")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold: one row per document and item."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_items(documents, table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("benchmark_items"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages removed that an earlier document holds already."""
    documents = table(spark, folder, "documents")
    return repeated_spans.remove_repeated_spans(documents)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return vector_search.search_neighbours(table(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links between texts that share 85 % of their four-word shingles."""
    return similarity_join.link_documents(table(spark, folder, "documents"), words=4, percent=85)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log likelihood under a model of the corpus; a seventh of it is held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.train_language_model(documents.where(~held_out))
    scored = language_model.score_texts(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of sixteen shards of equal size that group documents by metadata."""
    documents = table(spark, folder, "documents")
    placed = sharding.assign_shards(documents, ["source", "lang", "n_chars"], shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as a code of sixteen bytes, with its error and that of all embeddings of its label."""
    codes, books = vector_codes.compress_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    codes = stored(codes, "codes")
    labels = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows")), "labels")
    summed = join_groups(codes, labels, "label", "rows")
    return summed.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
