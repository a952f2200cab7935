"""Stages of the corpus pipeline on rows whose ids are null, repeated or shared by different texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from shiftwise.llm.common import numbered, passing_folders

SCHEMA = "doc_id long, text string, source string, n_chars long"


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t)) for i, t, s in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_ids():
    """Null ids, a row delivered twice, and two texts under one id; all texts differ in length."""
    rows = [(None, prose(1, 50)), (None, prose(2, 51)), (7, prose(3, 52)), (7, prose(3, 52)), (8, prose(4, 53)), (8, prose(5, 54))]
    return [(i, t, "s") for i, t in rows]


def test_good_documents_of_any_id_stay(spark, odd_ids):
    kept = corpus_pipeline.keep_good(spark, table(spark, odd_ids), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter((i, t) for i, t, _ in odd_ids)


def test_one_row_of_each_group_of_copies_stays(spark, odd_ids):
    # Id 8 has two texts: one is the first of its copies, the other a copy of the text of id 3.
    rows = [*odd_ids, (9, odd_ids[4][1], "s"), (None, odd_ids[0][1], "s"), (3, odd_ids[5][1] + " end", "s")]
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, rows), "").collect()
    expected = [odd_ids[0], odd_ids[1], odd_ids[2], odd_ids[4], rows[-1]]
    assert Counter((r.doc_id, r.text) for r in kept) == Counter((i, t) for i, t, _ in expected)


def test_personal_data_is_masked_in_rows_of_any_id(spark, odd_ids):
    # Made-up addresses, at another place in each text.
    rows = [(i, f"{t[:n * 7]}ann@mail.example.com {t[n * 7:]}", s) for n, (i, t, s) in enumerate(odd_ids)]
    masked = corpus_pipeline.mask_personal_data(spark, table(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text) for r in masked) == Counter(
        (i, t.replace("ann@mail.example.com", "[email]")) for i, t, _ in rows)


def test_rows_of_any_id_enter_the_mix_as_planned(spark, odd_ids):
    # One source: every row enters once.
    mix = corpus_pipeline.mix_sources(spark, table(spark, odd_ids), "").collect()
    assert Counter((r.doc_id, r.text) for r in mix) == Counter((i, t) for i, t, _ in odd_ids)


def test_rows_of_any_id_are_encoded(spark, odd_ids):
    tokens = corpus_pipeline.encode(spark, table(spark, odd_ids), "").collect()
    assert Counter(r.doc_id for r in tokens) == Counter(i for i, _, _ in odd_ids) and all(r.ids for r in tokens)


def test_stages_take_empty_tables_and_any_column_names(spark):
    names = ["_row", "spans", "copies", "document", "_text", "host", "label", "node", "masked", "col"]
    more = "".join(f", {n} string" for n in names)
    rows = [(i, prose(i), "s", 0, *names) for i in range(3)]
    for table in (spark.createDataFrame(rows, SCHEMA + more), spark.createDataFrame([], SCHEMA + more)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, table, "")
            assert out.columns == table.columns and [tuple(r)[4:] for r in out.collect()] == [tuple(names)] * table.count()
        assert corpus_pipeline.encode(spark, table, "").count() == table.count()


def test_tables_that_a_stage_stores_for_itself_go_when_it_ends(spark, tmp_path):
    with passing_folders():
        rows = numbered(spark.range(5))
        inside = [path for path in rows.inputFiles() if os.path.exists(urlparse(path).path)]
        rows.write.parquet(str(tmp_path / "kept"))
    assert inside and not any(os.path.exists(urlparse(path).path) for path in inside)
    assert spark.read.parquet(str(tmp_path / "kept")).count() == 5
