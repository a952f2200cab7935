"""Hash trees over a dataset, with a proof for every row.

Each group of rows, such as a language, has a tree of its own; the groups'
roots are the leaves of one more tree, whose root stands for the dataset. A
row's proof holds all hashes beside its way up to that root, so one row can be
checked without any other.

A tree's leaves are cut into aligned tiles. Each tile hashes its own subtree.
Then tiles exchange the roots of their subtrees in rounds: in each round, every
tile receives one root from each of the ``fanout`` subtrees next to its own and
hashes them. All tiles below a node thus hash it for themselves, and after the
last round each one holds the root and all hashes beside its way up: nothing
has to be sent down the tree, and no step gathers more than ``fanout`` nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.common import saved, send_package, shuffle_width, source_key

#: Levels of the subtree of a tile.
TILE_LEVELS = 4
PATH = "array<struct<before:string,after:string>>"


def record_digest(*values: Column) -> Column:
    """Hex SHA-256 of a record: ``-`` for a null, else the value's UTF-8 length, a colon and the value as text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def path_digest(path: Column) -> Column:
    """Hex SHA-256 of all hashes in a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def subtree(leaves: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """All levels of nodes from ``leaves`` up: ``levels`` of them, or until one node is left."""
    nodes = [leaves]
    while len(nodes) <= levels if levels is not None else len(nodes[-1]) > 1:
        below = nodes[-1]
        nodes.append([sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return nodes


def _placed(leaves: DataFrame) -> DataFrame:
    """Add every leaf's place in its tree, from 0, and the tree's number of leaves; a tree may hold any share of all rows."""
    order = ["tree", "id", "leaf"]
    ranged = saved(leaves.repartitionByRange(shuffle_width(leaves.sparkSession), *order).withColumn("range", F.spark_partition_id()))
    by_tree = Window.partitionBy("tree")
    before = F.sum("n").over(by_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "tree", "range", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(by_tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy("id", "leaf"))
    return ranged.withColumn("within", within).join(ranges, ["tree", "range"]).withColumn("place", F.col("before") + F.col("within") - 1)


def exchanged(nodes: DataFrame, fanout: int) -> DataFrame:
    """Let the nodes of each tree find their root and the hashes beside their ways up.

    ``nodes`` has tree, place (from 0), size (nodes of the tree) and digest.
    Returns tree, place, root and path. In a round, nodes are the parts of
    subtrees of equal width; a part receives from each of the other subtrees
    the part at its own place. The last subtree may have fewer parts, which
    then serve several places.
    """
    largest, width = nodes.agg(F.max("size")).first()[0] or 0, 1
    parts = nodes.select("tree", "place", "size", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    while width < largest:
        lane, group, child = (F.expr(e) for e in (f"place % {width}", f"place div {width * fanout}", f"place div {width} % {fanout}"))
        own, first = (F.least(F.lit(width), F.col("size") - start) for start in (F.col("place") - lane, group * width * fanout))
        kept = F.struct("place", "size", "path")
        sent = parts.select("tree", group.alias("group"), lane.alias("from"), child.alias("child"), "root", kept.alias("kept"),
                            F.explode(F.sequence(lane, first - 1, own)).alias("lane"))
        received = sent.groupBy("tree", "group", "lane").agg(F.array_sort(F.collect_list(F.struct(
            "child", "root", F.when(F.col("lane") == F.col("from"), F.col("kept")).alias("kept")))).alias("met"))

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("met", keep), lambda m: m["root"]), "")

        at = received.select("tree", "met", F.explode("met").alias("m")).where("m.kept is not null")
        beside = F.struct(joined(lambda m: m["child"] < F.col("m.child")).alias("before"),
                          joined(lambda m: m["child"] > F.col("m.child")).alias("after"))
        grows = F.col("m.kept.size") > width  # a smaller tree has found its root already
        parts = at.select(
            "tree", "m.kept.place", "m.kept.size",
            F.when(grows, F.sha2(joined(lambda m: F.lit(True)), 256)).otherwise(F.col("m.root")).alias("root"),
            F.when(grows, F.concat("m.kept.path", F.array(beside))).otherwise(F.col("m.kept.path")).alias("path"))
        width *= fanout
    return saved(parts.select("tree", "place", "root", "path"))


def manifest(rows: DataFrame, leaf: Column, id_column: str = "doc_id", tree_column: str = "lang", carried: dict[str, Column] | None = None,
             fanout: int = 8) -> DataFrame:
    """Prove every row of a dataset.

    ``leaf`` is a row's digest (see ``record_digest``). Rows with equal values
    of ``tree_column`` (null is one value) form a tree, in ascending order of
    ``id_column``, null first, then of the digest. Trees stand in the order of
    their values, null first. Returns doc_id, leaf, subroot (the tree's root),
    root, path (the hashes before and after each node on the way up) and the
    ``carried`` columns. Repeated rows are leaves of their own; an empty table
    gives an empty result.
    """
    spark, carried = rows.sparkSession, carried or {}
    send_package(spark)
    extra = F.struct(F.lit(0).alias("_"), *[column.alias(f"c{i}") for i, column in enumerate(carried.values())])
    leaves = saved(rows.select(source_key(F.col(tree_column)).alias("tree"), F.col(id_column).cast("long").alias("id"),
                               leaf.alias("leaf"), extra.alias("extra")))
    tile = fanout**TILE_LEVELS
    tiles = saved(_placed(leaves).groupBy("tree", F.expr(f"place div {tile}").alias("tile")).agg(
        F.expr(f"(max(size) + {tile - 1}) div {tile}").alias("tiles"),
        F.array_sort(F.collect_list(F.struct("place", "id", "leaf", "extra"))).alias("leaves")))

    def levels(tiles_in_tree: int) -> int | None:
        return TILE_LEVELS if tiles_in_tree > 1 else None

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [subtree(own.values.to_pylist(), fanout, levels(n.as_py()))[-1][0]
                     for n, own in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(roots, pa.string())], ["tree", "place", "size", "digest"])

    ways = exchanged(tiles.select("tree", "tile", "tiles", "leaves.leaf").mapInArrow(
        tops, "tree string, place long, size long, digest string"), fanout)
    subroots = ways.where("place = 0")  # one row for each tree
    trees = exchanged(subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"),
        F.lit(subroots.count()).cast("long").alias("size"), F.col("root").alias("digest")), fanout)
    named = subroots.select("tree", (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place")).join(
        trees.drop("tree"), "place").select("tree", F.col("root").alias("dataset_root"), F.col("path").alias("last"))
    whole = tiles.join(ways.withColumnRenamed("place", "tile"), ["tree", "tile"]).join(named, "tree").select(
        "tiles", "leaves", F.col("root").alias("subroot"), F.col("dataset_root").alias("root"), F.concat("path", "last").alias("path"))

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, own, subroot, root, path in zip(*batch.columns, strict=True):
                held = own.values
                nodes, above = subtree(held.field("leaf").to_pylist(), fanout, levels(n.as_py())), path.as_py()
                beside = []  # for each level, what stands before and after each node in its run
                for level in nodes[:-1]:
                    runs = [level[i:i + fanout] for i in range(0, len(level), fanout)]
                    beside.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
                upper = [(s["before"], s["after"]) for s in above]
                steps = [s for i in range(len(held)) for s in [*(level[i // fanout**k] for k, level in enumerate(beside)), *upper]]
                sides = [pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)]
                ends = np.arange(len(held) + 1, dtype=np.int32) * (len(beside) + len(upper))
                yield pa.RecordBatch.from_arrays(
                    [held.field("id"), held.field("leaf"), pa.array([subroot.as_py()] * len(held)), pa.array([root.as_py()] * len(held)),
                     pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["before", "after"])), held.field("extra")],
                    ["doc_id", "leaf", "subroot", "root", "path", "extra"])

    proved = whole.mapInArrow(prove, f"doc_id long, leaf string, subroot string, root string, path {PATH}, "
                                     f"extra {leaves.schema['extra'].dataType.simpleString()}")
    return proved.select("doc_id", "leaf", "subroot", "root", "path", *[F.col(f"extra.c{i}").alias(name) for i, name in enumerate(carried)])
