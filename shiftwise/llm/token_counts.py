"""Counting the tokens of texts with a stored tokenizer.

Words repeat, so each Arrow batch is cut at safe places and only words not
met lately go through the tokenizer, many at a time. A text's count is the
sum over its words. Only lengths leave the function.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftwise.llm.common import send_package
from shiftwise.llm.pieces import pieces, segments

#: Words whose counts a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Characters gathered before the tokenizer is called.
BATCH_CHARS = 4_000_000


@lru_cache(maxsize=2)
def tokenizer_of(stored: str) -> tuple[Tokenizer, dict[str, int]]:
    """The tokenizer of a file's content and the counts it has given; a Python worker keeps both between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
    tokenizer = Tokenizer.from_str(stored)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def token_counts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Count the tokens of every whole text, without added special tokens.

    ``tokenizer_file`` is a byte-level ``.json`` file of the ``tokenizers``
    library. The driver reads it and sends its content (a few MB) to the
    executors. Special strings inside texts count as the library treats them.
    Returns doc_id, n_bytes (UTF-8) and n_tokens; a null text is empty, and
    repeated rows stay repeated.
    """
    send_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        stored = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = tokenizer_of(stored.value)

        def add(waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
            if len(known) > REMEMBERED:
                known.clear()
            unseen = list(set().union(*(words for _, words in waiting)).difference(known))
            known.update(zip(unseen, map(len, tokenizer.encode_batch_fast(unseen, add_special_tokens=False)), strict=True))
            for row, words in waiting:
                totals[row] += sum(map(known.__getitem__, words))
            waiting.clear()

        for batch in batches:
            texts = batch.column(1)
            totals, waiting, held = [0] * len(texts), [], 0
            for row, text in enumerate(texts):
                for part in segments(text.as_py()):
                    waiting.append((row, pieces(part)))
                    held += len(part)
                    if held > BATCH_CHARS:
                        add(waiting, totals)
                        held = 0
            add(waiting, totals)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(totals, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all stored documents, and whether they exceed 512 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = token_counts(spark.read.parquet(f"{table_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
