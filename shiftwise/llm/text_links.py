"""Linking texts whose sets of word shingles are similar.

Equal sets are one node. Nodes that may be linked share several blocks of their
parity sketches (see ``shingles``), which one shuffle of block hashes brings
together. Every node is first compared with one other node only, the most
central of those it shares most blocks with; this joins most copies into
groups. Then nodes of different groups are compared. As linked nodes share
several blocks, each node can leave out as many less one of its most common
blocks there, and a short sketch rules out most other pairs. Every comparison
is exact, and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.common import saved, send_package, small_broadcast
from shiftwise.llm.components import components
from shiftwise.llm.shingles import Bands, mixed, shingle_set, short_sketch

SKETCH_WORDS = 8
#: Shingles that a task gathers before it hands their sets to Spark.
SHINGLES_AT_ONCE = 500_000


def _node(shingles: np.ndarray) -> int:
    """A hash that equal sets share."""
    return int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


def _nodes(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ((len(s), _node(s)) for s in (shingle_set(t.as_py(), width) for t in batch.column(1)))
            sizes, nodes = zip(*sets, strict=True) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())], ["doc_id", "n_shingles", "node"])
    return docs.mapInArrow(run, "doc_id long, n_shingles long, node long")


def _blocks(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each node's block hashes; a node that a task meets again is left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, met = Bands(percent), set()
        for batch in batches:
            nodes, found = [], [(np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32))]
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width)
                if len(shingles) and (node := _node(shingles)) not in met:
                    met.add(node)
                    nodes.append(node)
                    found.append(bands.keys(shingles))
            keys, agreeing, band = map(np.concatenate, zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), [len(f[0]) for f in found[1:]])),
                 pa.array(agreeing), pa.array(band)], ["block", "node", "agreeing", "band"])
    return docs.mapInArrow(run, "block long, node long, agreeing int, band int")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def batch_of(sets: list[np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        sketches = np.concatenate([short_sketch(s, SKETCH_WORDS) for s in sets])
        return pa.RecordBatch.from_arrays(
            [pa.array([_node(s) for s in sets]), pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)),
             pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * SKETCH_WORDS, sketches)],
            ["node", "shingles", "sketch"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            for text in batch.column(1):
                sets.append(shingle_set(text.as_py(), width))
                held += len(sets[-1])
                if held >= SHINGLES_AT_ONCE:
                    yield batch_of(sets)
                    sets, held = [], 0
        if sets:
            yield batch_of(sets)
    return docs.mapInArrow(run, "node long, shingles array<long>, sketch array<long>")


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether sizes and short sketches of two sets, ``x.n`` and ``x.sketch``, allow a link."""
    differ = F.aggregate(F.zip_with(f"{x}.sketch", f"{y}.sketch", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0),
                         lambda total, bits: total + bits)
    return ((100 * F.least(f"{x}.n", f"{y}.n") >= percent * F.greatest(f"{x}.n", f"{y}.n"))
            & ((100 + percent) * differ <= (100 - percent) * (F.col(f"{x}.n") + F.col(f"{y}.n"))))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; only their sets are moved, once for each pair."""
    pairs = saved(pairs)
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")).join(
        small_broadcast(pairs.select("b").distinct()), "b", "left_semi")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (a.join(small_broadcast(pairs), "a").join(b, "b")
            .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def _shared_blocks(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Blocks that nodes share: block, node, band, agreeing and holders, the number of nodes that have it.

    Nodes that share fewer blocks of a sketch than linked ones do are left out.
    """
    by_block = Window.partitionBy("block").orderBy("node")
    before, after = F.lag("node").over(by_block), F.lead("node").over(by_block)
    enough = F.count(F.lit(1)).over(Window.partitionBy("node", "band")) >= F.col("agreeing")
    rows = saved(_blocks(texts, width, percent)
                 .withColumn("before", before).where("before is null or before != node")  # each node once
                 .withColumn("before", before).withColumn("after", after).where("before is not null or after is not null")
                 .select("block", "node", "band", "agreeing"))
    rows = saved(rows.withColumn("enough", enough).where("enough").drop("enough"))
    holders = rows.groupBy("block").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    return saved(rows.join(holders, "block").withColumn("enough", enough).where("enough").drop("enough"))


def _nearest_centres(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node and the node to compare it with first.

    A block is represented by the node that shares most blocks with others;
    a node is compared with the one that represents most of its blocks.
    """
    central = shared.groupBy("node").agg(F.sum("holders").alias("central"))
    members = shared.join(central, "node")
    centres = members.groupBy("block").agg(F.max_by("node", F.struct("central", "node")).alias("centre"))
    met = members.join(centres, "block").where("node != centre").groupBy("node", "centre").agg(F.count(F.lit(1)).alias("blocks"))
    return met.groupBy(F.col("node").alias("a")).agg(F.max_by("centre", F.struct("blocks", "centre")).alias("b"))


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Group documents that are linked by similar texts.

    Two documents are linked when the distinct ``width``-word shingles that
    both hold are at least ``percent`` per cent of those that either holds.
    Returns doc_id, n_shingles and component_id, the smallest doc_id that can
    be reached over links (null if all ids are null). Texts that are null or
    have no words are linked with nothing. Repeated rows stay repeated; an
    empty table gives an empty result.
    """
    send_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    nodes = saved(_nodes(texts, width))
    shared = _shared_blocks(texts, width, percent)
    shown_by = nodes.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"))
    sets = saved(_sets(texts.join(shown_by, "doc_id", "left_semi"), width).dropDuplicates(["node"]))
    sketches = sets.select("node", F.size("shingles").alias("n"), "sketch")

    x = sketches.select(F.col("node").alias("a"), F.struct("n", "sketch").alias("x"))
    y = sketches.select(F.col("node").alias("b"), F.struct("n", "sketch").alias("y"))
    links = saved(_linked(_nearest_centres(shared).join(x, "a").join(y, "b").where(_may_link("x", "y", percent)).select("a", "b"),
                          sets, percent))

    # What is left: nodes of different groups. Two steps join nodes that were linked to the same one; a group that is
    # still in parts only costs a few more comparisons.
    labels = components(links, most_steps=2)
    common_first = Window.partitionBy("node", "band").orderBy(F.desc("holders"), "block")
    members = (shared.withColumn("place", F.row_number().over(common_first)).where("place >= agreeing").select("block", "node")
               .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    open_blocks = members.groupBy("block").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    members = saved(members.join(open_blocks.select("block"), "block", "left_semi").join(sketches, "node"))
    pairs = members.alias("x").join(members.alias("y"), (F.col("x.block") == F.col("y.block")) & (F.col("x.label") < F.col("y.label"))
                                    & _may_link("x", "y", percent))
    links = saved(links.unionByName(_linked(
        pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), sets, percent)))

    grouped = nodes.join(components(links), "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("label", "node")).alias("group"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_links(spark, table_dir: str) -> DataFrame:
    """Groups of stored documents that share at least 85% of their 4-word shingles with another one."""
    return similar_texts(spark.read.parquet(f"{table_dir}/documents.parquet"), width=4, percent=85)
