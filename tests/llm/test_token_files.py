"""Token files: an exact round trip, and ids equal to the tokenizer library's."""

from __future__ import annotations

import os

import numpy as np
import pytest

from shiftwise.llm import simple8b, token_files

VOCABULARY = f"{os.environ.get('TOKENIZER_DIR', '')}/byte_bpe_50k.json"


@pytest.mark.parametrize("seed", range(20))
def test_any_integers_come_back(seed):
    draw = np.random.default_rng(seed)
    lengths = draw.integers(0, (3, 40, 500, 5000)[seed % 4], 6)
    values = draw.integers(0, 2**63, lengths.sum(), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values >>= draw.integers(0, 64, lengths.sum()).astype(np.uint64)
    sizes, sequence = simple8b.block_sizes(lengths)
    assert np.bincount(sequence, sizes, len(lengths)).tolist() == lengths.tolist()
    words, taken = simple8b.packed(values, sizes)
    assert simple8b.unpacked(words).tolist() == values.tolist() and taken.sum() == len(words)
    word, place = np.cumsum(taken) - taken, np.cumsum(sizes) - sizes
    for w, n, p, size in zip(word, taken, place, sizes, strict=True):  # each block alone
        assert simple8b.unpacked(words[w:w + n]).tolist() == values[p:p + size].tolist()


def test_files_hold_the_ids_of_the_library_in_order(spark, tmp_dir, monkeypatch):
    from tokenizers import Tokenizer

    # Made-up texts; the long one is cut into several parts.
    texts = {7: "b", 3: None, 5: "", 1: "It's <|endoftext|> 12,5  a\0b\r\n\n ", None: " \x85 x", 9: "word, and\tmore " * 70_000, 8: "b"}
    rows = [(i, t, "clash", 1) for i, t in [*texts.items(), (7, "b"), (7, "c")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(3)
    token_files.write_tokens(docs, VOCABULARY, f"{tmp_dir}/t", end_id=2)
    got = sorted(token_files.read_tokens(spark, f"{tmp_dir}/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 3, 5, 7, 7, 7, 8, 9]
    library, start = Tokenizer.from_file(VOCABULARY), 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        wanted = [texts[r.doc_id] or ""] if r.doc_id != 7 else ["b", "c"]
        assert ids in [[*library.encode(t, add_special_tokens=False).ids, 2] for t in wanted]
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)


def test_an_empty_table_gives_empty_files(spark, tmp_dir):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, f"{tmp_dir}/t")
    assert token_files.read_tokens(spark, f"{tmp_dir}/t").count() == 0
