"""Files of token ids for training: written in the order of document ids, read back at any document.

A token folder is a Parquet dataset. Its rows are runs of whole documents, in
ascending order within a file; ``part`` numbers the files in order:

* part, first: the file's number, and the ids in the file before this row
* doc_ids, lengths: the row's documents, and how many ids each has
* offsets: the word that each block of ids begins at (see ``simple8b``; every
  document begins a block)
* words: the ids, coded as little-endian 64-bit words
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftwise.llm.common import passing_folder, send_package, shuffle_width
from shiftwise.llm.pieces import SPACE, pieces, segments
from shiftwise.llm.simple8b import block_sizes, packed, unpacked

SCHEMA = "part int, first long, doc_ids array<long>, lengths array<long>, offsets array<int>, words binary"
#: Characters that are encoded at once; a row holds the documents that end among them.
CHARS_AT_ONCE = 4_000_000
#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000


class WordIds:
    """Token ids of texts, from those of their words: each word goes through the tokenizer once."""

    def __init__(self, stored: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        self.tokenizer = Tokenizer.from_str(stored)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts, one part after the other, and the number of ids of each."""
        if any("\0" in part for part in parts):
            words = pa.array([pieces(part) for part in parts], pa.list_(pa.string()))
        else:  # every white space after another character is a place to cut at
            cut = pc.replace_substring_regex(pa.array(parts, pa.string()), f"([^{SPACE}])([{SPACE}])", "\\1\0\\2")
            words = pc.split_pattern(cut, "\0")
        distinct = words.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        spelled = distinct.dictionary.to_pylist()
        unseen = [word for word in spelled if word not in self.known]
        for word, found in zip(unseen, self.tokenizer.encode_batch_fast(unseen, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, np.uint32).tobytes()
        ids = [self.known[word] for word in spelled]
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        starts, places = np.cumsum(sizes, dtype=np.int32) - sizes, distinct.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[places], dtype=np.int64)])
        own = np.repeat((starts[places] - ends[:-1]).astype(np.int32), sizes[places]) + np.arange(ends[-1], dtype=np.int32)
        return np.frombuffer(b"".join(ids), np.uint32)[own], np.diff(ends[words.offsets.to_numpy()])


@lru_cache(maxsize=2)
def word_ids_of(stored: str) -> WordIds:
    """The encoder of a tokenizer file's content; a Python worker keeps it between tasks."""
    return WordIds(stored)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[int], list[str]]]:
    """Documents in runs of some length: their ids, how many parts each text was cut into, and these parts."""
    docs, numbers, parts, held = [], [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            cut = list(segments(text.as_py()))
            docs.append(doc_id)
            numbers.append(len(cut))
            parts += cut
            held += sum(map(len, cut))
            if held > CHARS_AT_ONCE:
                yield docs, numbers, parts
                docs, numbers, parts, held = [], [], [], 0
    if docs:
        yield docs, numbers, parts


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write the ids to ``folder``, which must not exist yet.

    ``tokenizer_file`` is a byte-level ``.json`` file of the ``tokenizers``
    library; its content goes from the driver to the executors. Texts get no
    added special tokens, but ``end_id`` after each document, if given.
    Documents ascend by id, null ids first; those of one id ascend by a hash
    of their text. A null text is empty. An empty table gives a folder without rows.
    """
    send_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        stored = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = word_ids_of(stored.value), TaskContext.get().partitionId(), 0
        for doc_ids, numbers, parts in _runs(batches):
            at, ids, sizes = 0, [], np.zeros(len(parts), np.int64)
            while at < len(parts):  # a very long text is encoded in several steps
                until, held = at, 0
                while until < len(parts) and held <= CHARS_AT_ONCE:
                    held += len(parts[until])
                    until += 1
                found, sizes[at:until] = encoder.encode(parts[at:until])
                ids.append(found)
                at = until
            ends = np.cumsum(np.concatenate([[0], sizes]))[np.cumsum(numbers)]
            ids = np.insert(np.concatenate(ids), np.repeat(ends, len(end)), np.tile(end, len(ends)))
            lengths = np.diff(ends, prepend=0) + len(end)
            words, taken = packed(ids, block_sizes(lengths)[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([lengths]), pa.array([(np.cumsum(taken) - taken).astype(np.int32)], pa.list_(pa.int32())),
                 pa.array([words.astype("<u8").tobytes()])], ["part", "first", "doc_ids", "lengths", "offsets", "words"])
            first += len(ids)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    keys = ["doc_id", F.xxhash64("text")]
    (rows.repartitionByRange(shuffle_width(docs.sparkSession), *keys).sortWithinPartitions(*keys)
     .mapInArrow(encode, SCHEMA).write.parquet(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids,
    as little-endian unsigned 32-bit integers in one binary value, which
    ``numpy.frombuffer`` reads.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, doc_ids, lengths, words = (batch.column(i)[row] for i in range(4))
                sizes = lengths.values.to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes)])
                ids = unpacked(np.frombuffer(words.as_buffer(), "<u8")).astype("<u4")
                held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(first.as_py() + ends[:-1]), pa.array(sizes), held.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    send_package(spark)
    rows = spark.read.schema(SCHEMA).parquet(folder)
    # One row for each file: how many ids are in the files before it.
    files = rows.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(files), "part").select((F.col("first") + F.col("before")).alias("first"), "doc_ids", "lengths", "words")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


def document_tokens(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all stored documents, each closed by id 2, and list what the files hold."""
    folder = passing_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{table_dir}/documents.parquet"),
                 f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", folder, end_id=2)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
