"""Nearest vectors by cross-polytope hashing.

A fast pseudo-rotation (random signs, then a Hadamard transform, three times)
spreads a vector's direction; its bucket is the signed axis it comes to lie
closest to. Each table rotates in its own way. A query looks into its nearest
few buckets of every table and compares the vectors found there exactly.

Buckets are cut into parts of bounded size. Queries stream past each part,
which returns its nearest vectors only, so that neither a bucket's rows nor
pairs of rows are ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.common import saved, send_package, small_broadcast

#: Vectors in a part of a bucket, on average.
PART_ROWS = 8_192


def rotated(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """Pseudo-rotate rows whose width is a power of two."""
    width = vectors.shape[1]
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        vectors, half = vectors * sign, 1
        while half < width:
            pairs = vectors.reshape(-1, width // (2 * half), 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            vectors, half = vectors.reshape(-1, width), 2 * half
    return vectors


def nearest_axes(vectors: np.ndarray, table: int, probes: int | None, seed: int) -> np.ndarray:
    """The ``probes`` signed axes (or all) that each row lies closest to, nearest first."""
    turned = rotated(vectors, table, seed)
    return np.argsort(-np.concatenate([turned, -turned], 1), axis=1, kind="stable")[:, :probes]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest rows but itself: query ids, ids and exact Euclidean distances."""
    rough = (vectors**2).sum(1) - 2 * queries @ vectors.T + (queries**2).sum(1)[:, None]
    rough[query_ids[:, None] == ids] = np.inf
    last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    # The rough values are off by rounding; all that may belong to the nearest are measured exactly.
    scale = 1e-9 * ((vectors**2).sum(1).max() + (queries**2).sum(1))
    found = []
    for row, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
        near = np.flatnonzero((rough[row] <= last[row] + scale[row]) & (rough[row] < np.inf))
        exact = np.sqrt(((vectors[near] - query) ** 2).sum(1))
        best = np.lexsort((ids[near], exact))[:k]
        found.append((np.full(len(best), query_id), ids[near][best], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def usable(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors, as id and v, without vectors that have no direction."""
    ok = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v")).where(
        F.col("id").isNotNull() & ok & F.exists("v", lambda x: x != 0))


def in_buckets(rows: DataFrame, tables: int, probes: int | None, seed: int) -> DataFrame:
    """Each vector once for every table and probe, with the bucket it falls into; without ``probes``, in all buckets.

    Vectors of different lengths never share a bucket.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for width in map(int, np.unique(widths)):
                own, padded = batch.filter(pa.array(widths == width)), 1 << (width - 1).bit_length()
                units = _matrix(own.column(1)).astype(np.float64)
                units = np.pad(units / np.abs(units).max(1, keepdims=True), ((0, 0), (0, padded - width)))
                for table in range(tables):
                    axes = nearest_axes(units, table, probes, seed)
                    for probe in range(axes.shape[1]):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(axes[:, probe] + 2 * padded * table + (width << 32), pa.int64()), *own.columns],
                            ["bucket", "id", "v"])

    return rows.mapInArrow(run, f"bucket long, id long, v {rows.schema['v'].dataType.simpleString()}")


def nearest_in_buckets(index: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the rows that share a bucket with a query: query_id, vec_id and score."""
    # One row for each bucket: for each length of vectors, tables times twice that length at most, up to padding.
    parts = small_broadcast(saved(
        index.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))))
    rows = index.join(parts, "bucket").select(
        "bucket", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), F.lit(False).alias("asks"), "id", "v")
    rows = rows.unionByName(asked.join(parts, "bucket").select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"), "id", "v"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, ids, stored = None, [], None, None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], 1)
            numbers = batch.column(3).to_numpy()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
            for begin, end in zip(cuts, cuts[1:], strict=False):
                if at != (part := tuple(keys[begin, :2])):
                    at, held, ids = part, [], None
                own, data = numbers[begin:end], _matrix(batch.column(4).slice(begin, end - begin)).astype(np.float64)
                if not keys[begin, 2]:
                    held.append((own, data))
                elif held or ids is not None:
                    if held:
                        ids, stored = (np.concatenate(x) for x in zip(*held, strict=True))
                        held = []
                    for first in range(0, end - begin, 512):
                        block = slice(first, first + 512)
                        found = nearest(ids, stored, own[block], data[block], k)
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = (rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "asks")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 8, probes: int = 16,
                       seed: int = 1, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest rows of ``vectors`` by Euclidean distance, itself left out.

    Both tables hold an id and an array of numbers. Vectors that are null,
    zero or hold null or non-finite components take no part; the others are
    compared with vectors of their own length only. More tables and probes find more of the true neighbours and take more time; queries whose
    buckets hold fewer than ``k`` rows look into all buckets of one table.
    Returns query_id, rank (from 1; ties go to the smaller id), vec_id and
    score (the distance, in double precision). Repeated ids count once.
    """
    send_package(vectors.sparkSession)
    rows = usable(vectors, id_column, vector_column)
    asked = usable(queries, id_column, vector_column)
    index = in_buckets(rows, tables, 1, seed)
    found = saved(nearest_in_buckets(index, in_buckets(asked, tables, probes, seed), k))
    few = saved(asked.join(found.where(F.col("rank") == k), F.col("id") == F.col("query_id"), "left_anti"))
    if not few.isEmpty():
        lengths = small_broadcast(few.select(F.size("v").alias("length")).distinct())
        whole = in_buckets(rows.join(lengths, F.size("v") == F.col("length"), "left_semi"), 1, 1, seed)
        every = nearest_in_buckets(whole, in_buckets(few, 1, None, seed), k)
        found = found.join(few, F.col("id") == F.col("query_id"), "left_anti").unionByName(every)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, table_dir: str) -> DataFrame:
    """The ten nearest stored vectors of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{table_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
