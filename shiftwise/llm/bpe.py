"""Byte-pair encoding of texts to token ids, and back.

A word starts as a linked list of single-byte symbols. A priority queue holds
the merge rank of every neighbouring pair; the lowest rank is merged first,
and entries whose symbols have changed since are skipped. Decoding joins the
vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.common import send_package
from shiftwise.llm.pieces import pieces, segments

#: How byte-level vocabularies split text before merging: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words, and parts of texts, whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Stands where a symbol has been merged into the one before it. Token ids are smaller.
NO_SYMBOL = (1 << 24) - 1


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in stored vocabularies.

    Visible Latin-1 characters stand for themselves, all other bytes for the
    characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Remembered(dict):
    """Results of a function by its argument; it starts afresh when it holds too many."""

    def __init__(self, function: Callable[[str], Any]) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> Any:
        if len(self) > REMEMBERED:
            self.clear()
        self[key] = found = self.function(key)
        return found


class Vocabulary:
    """Token ids, merge ranks and special strings of a byte-level ``.json`` file."""

    def __init__(self, stored: str) -> None:
        content = json.loads(stored)
        ids, letters = content["model"]["vocab"], byte_letters()
        first = [ids[letter] for letter in sorted(letters, key=letters.get)]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"])
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {a << 24 | b: rank for rank, (a, b, _) in enumerate(pairs)}
        self.merged = [merged for _, _, merged in pairs]
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._split = regex.compile(PATTERN)
        # Token ids are kept as 32-bit integers in bytes, which take the least memory.
        self._words = Remembered(lambda word: array("i", self._merged(list(map(first.__getitem__, word.encode())))).tobytes())
        self._parts = Remembered(self._encoded)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special strings in it become special tokens."""
        return np.frombuffer(self._encoded(text), np.int32).tolist()

    def _encoded(self, text: str) -> bytes:
        if not any(s in text for s in self.special):
            return b"".join(map(self._words.__getitem__, self._split.findall(text)))
        return b"".join(array("i", [self.special[part]]).tobytes() if part in self.special else self._encoded(part)
                        for part in self._special.split(text))

    def encode_parts(self, parts: list[str]) -> bytes:
        """Token ids of safely cut parts of a text (see ``pieces``), as 32-bit integers."""
        return b"".join(map(self._parts.__getitem__, parts))

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")

    def _merged(self, symbols: list[int]) -> list[int]:
        """Merge a word's byte symbols, lowest rank first, leftmost first among equals."""
        ranks, end = self.ranks, len(symbols)
        before, after = list(range(-1, end)), list(range(1, end + 1))
        symbols.append(NO_SYMBOL)  # follows the last one; it has no merges
        # An entry is a rank and a place in one number, so that the queue compares plain integers.
        queue = [rank * end + i for i in range(end - 1)
                 if (rank := ranks.get(symbols[i] << 24 | symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), end)
            j = after[i]
            if j > end or ranks.get(symbols[i] << 24 | symbols[j]) != rank:
                continue  # stale: one of the two symbols has been merged since
            symbols[i] = merged = self.merged[rank]
            symbols[j] = NO_SYMBOL
            after[i], after[j] = (k := after[j]), end + 1
            before[k] = i
            if (rank := ranks.get(merged << 24 | symbols[k])) is not None:
                heapq.heappush(queue, rank * end + i)
            if (h := before[i]) >= 0 and (rank := ranks.get(symbols[h] << 24 | merged)) is not None:
                heapq.heappush(queue, rank * end + h)
        return [s for s in symbols if s != NO_SYMBOL]


@lru_cache(maxsize=2)
def vocabulary_of(stored: str) -> Vocabulary:
    """The vocabulary of a file's content; a Python worker keeps it, and the words it knows, between tasks."""
    return Vocabulary(stored)


def _sent(docs: DataFrame, tokenizer_file: str):
    send_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text.

    ``tokenizer_file`` is a byte-level ``.json`` vocabulary; the driver sends
    its content to the executors. Returns doc_id and ids (array of int); a
    null or empty text has no ids, repeated rows stay repeated.
    """
    stored = _sent(docs, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(stored.value)
        for batch in batches:
            texts = [b"".join(vocabulary.encode_parts(pieces(part)) for part in segments(text.as_py()))
                     for text in batch.column(1)]
            ends = np.cumsum([0, *(len(t) // 4 for t in texts)], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(texts), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, ids)], ["doc_id", "ids"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Texts of token ids: takes doc_id and ids, adds text. Null ids give an empty text."""
    stored = _sent(tokens, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(stored.value)
        for batch in batches:
            texts = [vocabulary.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_encoding(spark, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every stored document's token ids and of the text they decode to."""
    file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokens = decoded(encoded(spark.read.parquet(f"{table_dir}/documents.parquet"), file), file)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
