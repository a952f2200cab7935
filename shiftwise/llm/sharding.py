"""Cutting documents into shards that all hold the same mixture of sources.

Rows are shuffled by a seed and ranked within their source. Sorting all rows
by rank as a share of their source's size interleaves the sources in
proportion, and cutting that order into equal runs gives shards with the same
mixture and sizes at most one row apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.common import saved, source_key, uniform_draw, with_rank


def interleaved_shards(docs: DataFrame, shards: int = 16, seed: int = 1, id_column: str = "doc_id",
                       text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Assign every row to one of ``shards`` shards, numbered from 0.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has
    none), text_crc32, shard and slot (place in the shard, gapless from 0).
    Null sources are one source. Repeated rows get places of their own; with
    fewer rows than shards some shards stay empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), source_key(F.col(source_column)).alias("_source"),
        uniform_draw(seed, F.col(id_column)).alias("_draw")))
    ties = ["doc_id", "text_crc32", "size"]
    ranked = with_rank(rows, ["_source"], "_draw", ties, "_rank", "_of")
    mixed = ranked.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_of"))
    placed = with_rank(mixed, [], "_share", ["_source", *ties], "_place", "_all")
    return (placed.withColumn("shard", F.expr(f"int(_place * {shards} div _all)"))
            .withColumn("slot", F.expr(f"_place - (shard * _all + {shards - 1}) div {shards}"))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def document_shards(spark, table_dir: str) -> DataFrame:
    """Sixteen shards of all stored documents, with row counts at most one apart."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    return interleaved_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
