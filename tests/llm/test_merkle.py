"""Hash trees against a plain version that holds all rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shiftwise.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands before and after its way up."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for i in range(len(nodes)):
            run, at = nodes[i - i % fanout:i - i % fanout + fanout], i % fanout
            for leaf in below[i]:
                ways[leaf].append(("".join(run[:at]), "".join(run[at + 1:])))
        below = [sum(below[i:i + fanout], []) for i in runs]
        nodes = [digest("".join(nodes[i:i + fanout])) for i in runs]
    return nodes[0], ways


@pytest.mark.parametrize(("levels", "fanout"), [(1, 2), (1, 3), (4, 8)])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels, fanout):
    monkeypatch.setattr(merkle, "TILE_LEVELS", levels)
    sizes = {None: 1, "": 2, "de": 9, "en": 61, "zé": 8}
    rows = [(i * 3 % 40, lang, f"t{i}", "clash") for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "en", None, "clash"), (5, "en", "t5", "clash"), (5, "en", "t5", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").repartition(4)
    got = merkle.manifest(docs, merkle.record_digest(F.col("doc_id"), F.col("text")), carried={"seen": F.col("text")}, fanout=fanout)
    got = got.withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("path"))).withColumn(
        "wrong", merkle.folded_root(F.sha2("leaf", 256), F.col("path")))

    def leaf(row) -> str:
        return digest("".join("-" if v is None else f"{len(str(v))}:{v}" for v in (row[0], row[2])))

    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in sizes]
    trees = [tree(list(map(leaf, group)), fanout) for group in groups]
    root, last = tree([t[0] for t in trees], fanout)
    expected = [(str(r[0]), str(r[2]), leaf(r), t[0], root, [*way, *end]) for group, t, end in zip(groups, trees, last, strict=True)
                for r, way in zip(group, t[1], strict=True)]
    found = got.collect()
    assert sorted((str(r.doc_id), str(r.seen), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found) == sorted(expected)
    assert all(r.folded == root != r.wrong for r in found)


def test_an_empty_table_has_no_proofs(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert merkle.manifest(none, merkle.record_digest(F.col("text"))).count() == 0
