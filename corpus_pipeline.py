"""From raw documents to token ids: filter, remove copies, mask, mix and encode.

Each stage is a function of (spark, docs, table_dir) that works on all rows its
predecessor kept. ``run`` writes every stage's result as Parquet into the
shared work folder and reads it back as the next stage's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm import bpe, mixing, personal_data, quality, text_links
from shiftwise.llm.common import numbered, passing_folders, saved
from shiftwise.session import new_folder


def _numbered_documents(docs: DataFrame) -> DataFrame:
    """Rows with a number of their own, and all their columns in one, so that no name can clash with new columns."""
    return numbered(docs.select(F.struct(*docs.columns).alias("document")))


def keep_good(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host does; null and empty texts fail."""
    return quality.good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its 5-word shingles: the one of the smallest id.

    Null ids come last. Texts without words are copies of nothing; of repeated rows one stays.
    """
    rows = _numbered_documents(docs)
    groups = text_links.similar_texts(rows.select("_row", "document.text"), id_column="_row").withColumnRenamed("doc_id", "_row")
    members = saved(groups.join(rows.select("_row", "document.doc_id"), "_row"))
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")).select("first._row")
    copies = members.select("_row").join(first, "_row", "left_anti")
    return rows.join(copies, "_row", "left_anti").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets; null texts stay null."""
    rows = _numbered_documents(docs)
    found = personal_data.personal_data(rows.select("_row", "document.text"), "_row").where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_row"), "spans")
    text = F.col("document.text")
    rows = rows.join(found, "_row", "left").withColumn(
        "masked", F.when(F.col("spans").isNotNull(), personal_data.masked(text, F.col("spans"))).otherwise(text))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return rows.select(*[new.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources' words stand 1 to 2 to 3, in turn; texts without words go."""
    rows = _numbered_documents(docs)
    parts = rows.select("_row", "document.doc_id", "document.text", "document.source")
    copies = mixing.mixed(parts, [1.0, 2.0, 3.0], row_column="_row").where("copies > 0").select("_row", "copies")
    return rows.join(copies, "_row").select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return bpe.encoded(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns doc_id and ids."""
    docs, folder = spark.read.parquet(f"{table_dir}/documents.parquet"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        with passing_folders():
            stage(spark, docs, table_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
