"""Named jobs: each reads a folder of Parquet tables and returns one row per document or page.

The jobs apply an operator with its production settings to a whole table and report compact
figures (sizes, checksums, group ids) instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm import (
    archives,
    curriculum,
    extraction,
    filter_audit,
    license_scan,
    likeness,
    line_dedup,
    near_copies,
    ngram_model,
    packing,
    quality_model,
    quality_rules,
    whitening,
)
from dispensary.session import fresh_folder


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/pages.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of sources weighted 5, 2, 1 takes, in training order.

    ``position`` is the progress of training (0 to 1) at which the document first comes up,
    null if it is not taken; documents that share a position follow by id.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "source")
    return (
        curriculum.plan_mix(docs)
        .select("doc_id", "size", "source_size", "target", "taken", F.get("copies", F.lit(0))["position"].alias("position"))
        .orderBy("position", "doc_id")
    )


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document, lines dropped because other documents share them, and a checksum of the rest."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    return packing.pack(read_documents(spark, tables_dir).select("doc_id", "text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality from 0 to 1, and whether it is good enough to train on."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return quality_model.score_quality(docs).select("doc_id", "quality", "kept")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near copies."""
    groups = near_copies.near_copy_groups(read_documents(spark, tables_dir).select("doc_id", "text"))
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    folder = fresh_folder(spark, "archives")
    archives.write_archives(read_pages(spark, tables_dir), folder)
    records = archives.read_archives(spark, folder, payloads=False).where("record_type != 'gap'")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, and whether readable rules learned from labels keep it."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    judged = quality_rules.judge(read_documents(spark, tables_dir).select("doc_id", "text"), labels)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how alike it is to an edited version and to the next document."""
    compared = likeness.compare_with_next(read_documents(spark, tables_dir).select("doc_id", "text"))
    return compared.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = extraction.extract(read_pages(spark, tables_dir))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under a model of four fifths of the corpus.

    Held out are the documents whose id, as text, has a CRC-32 that leaves 1 when divided by 5.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    scored = ngram_model.score_texts(docs, ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding along the four leading components of all distinct ones, each with variance 1."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    rows, fitted = whitening.whiten(embeddings, components=4)
    explained = F.array(*(F.lit(float(share)) for share in fitted.explained)).cast("array<double>")
    placed = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "at").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order, and which good or toxic documents go."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    judged = filter_audit.text_filters(docs).join(marks, "doc_id", "left")
    filters = {"A": "few_words", "B": "repetitive", "C": "shouting", "D": "markup", "E": "copy"}
    return filter_audit.audit_filters(judged, filters, "part", {"good_lost": "good", "toxic_lost": "toxic"})


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document: by fixed phrases, and by likeness to known notices."""
    found = license_scan.find_licenses(read_documents(spark, tables_dir).select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
