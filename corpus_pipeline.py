"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before it kept.  Run it with

    spark-submit --py-files dispensary.zip corpus_pipeline.py TABLES_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm import curriculum, line_dedup, near_copies, packing, quality_model
from dispensary.llm.text import keeping_columns
from dispensary.session import fresh_folder


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_model.keep_good(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that three or more of them share; ``n_chars`` follows the text."""
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return keeping_columns(docs, ["n_lines", "n_dropped"], line_dedup.drop_shared_lines).withColumn("n_chars", length)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out as their source's weight asks."""
    return curriculum.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_lines),
    ("near-copy removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet and read by the next."""
    out, docs = fresh_folder(spark, "corpus"), spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("sequence_id").count().summary().show()
