"""Reports of the corpus operators over a folder of tables: functions of a Spark session and the folder.

Each applies its operator to a whole table and returns flat columns that other
tools can compare and store.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.llm import licenses, mixing, packing, pii, quality_model, quality_rules, secrets, simhash, url_filter, vector_codes, vector_links, warc, whitening
from costlens.llm.common import scratch


def ranks_path() -> str:
    """Rank file of the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _span_columns(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """Counts per kind, a digest of the spans of ``kinds``, and all spans, as ``kind:start:end`` joined by commas."""
    of_kinds = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    joined = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter(spans, _is(kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(joined(of_kinds), 256).alias("base_sha256"), joined(F.col(spans)).alias("spans")]


def _is(kind: str):
    return lambda span: span["kind"] == kind


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, by the scorer trained on weak labels."""
    return quality_model.judge_quality(_documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest, all spans and their scores."""
    found = pii.find_pii(_documents(spark, folder))
    scores = F.transform("pii", lambda s: F.round(s["score"], 1)).alias("scores")
    return found.select("doc_id", *_span_columns("pii", ("email", "ip", "card", "phone")), scores)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024, with a checksum of every piece."""
    pieces = packing.pack(_documents(spark, folder), ranks_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of equal label."""
    return vector_links.link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest and all spans."""
    found = secrets.find_secrets(_documents(spark, folder))
    return found.select("doc_id", *_span_columns("secrets", ("assign", "access", "hex")))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_rules.apply_rules(_documents(spark, folder))
    m = F.col("measures")
    base_failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *[m[n].alias(n) for n in names], base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    return mixing.mix_report(_documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_filter.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives in the shared folder and report what reads back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = scratch(spark, "archives")
    warc.write_archives(pages, path)
    found = warc.page_records(warc.read_archives(spark, path))
    return found.select(
        F.col("id").cast(T.LongType()).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.col("refers_to").cast(T.LongType()).alias("refers_to"), "intact")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in every document, with the places of exact phrases and the best match's score."""
    found = licenses.find_licenses(_documents(spark, folder))
    phrases = F.filter("licenses", lambda m: m["exact"])
    starts = F.transform(phrases, lambda m: m["start"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["score"])), F.lit(0.0)).alias("score"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error and that of its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 32 strongest components, in units of standard deviation."""
    found = whitening.whiten_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), offset=1_000_000)
    return found.withColumnRenamed("id", "vec_id")
