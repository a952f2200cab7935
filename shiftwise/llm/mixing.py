"""Mixing sources to target weights, to the exact word.

Each source gets a budget of words. Whole passes over the source use up most
of it; what remains is a subset-sum problem on the counts of its texts by
length. Texts are taken from all lengths in proportion, a bounded knapsack
finds the last few texts that meet the budget, and a seeded order picks which
texts of each length are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.common import saved, send_package, source_key, uniform_draw, with_rank

#: Bits that the knapsack may hold: one for each word of its budget and each lot of texts.
KNAPSACK_BITS = 400_000_000


def budgets(sizes: dict[str, int], weights: dict[str, float], most: float = 3.0) -> dict[str, float]:
    """Words for each source: all words shared by weight, ``most`` times its size at most.

    What a source cannot take goes to the others by weight, until none is above its limit.
    """
    targets, open_sources, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: share * weights[s] for s in open_sources}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def used_lots(words: list[int], reached: int, total: int, within: int, first: int = 0) -> tuple[list[int], int]:
    """Which lots, of so many words each, lead from a sum in ``reached`` to ``total``, and that sum.

    ``reached`` holds sums as bits. Only 16 of the lots keep the sums before
    them at a time; the others' are worked out again.
    """
    if len(words) == 1:
        return ([], total) if reached >> total & 1 else ([first], total - words[0])
    step, before, used = -(-len(words) // 16), [], []
    for at in range(0, len(words), step):
        before.append(reached)
        for own in words[at:at + step]:
            reached |= reached << own & within
    for at in reversed(range(0, len(words), step)):
        more, total = used_lots(words[at:at + step], before.pop(), total, within, first + at)
        used += more
    return used, total


def fitted_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many texts of each length to take so that the words sum to ``budget``, or just below it."""
    # A source of few texts is left to the knapsack as a whole, others as far as several of their longest texts reach.
    most = max(KNAPSACK_BITS // max(1, sum(int(n).bit_length() for n in counts)), 8 * int(lengths.max()))
    taken = (counts.astype(object) * max(0, budget - most) // max(1, int((lengths * counts).sum()))).astype(np.int64)
    left, order = budget - int((lengths * taken).sum()), np.argsort(-lengths)
    for i in order:  # long texts first, until the knapsack can take over
        if (length := int(lengths[i])) and left > most:
            more = min(int(counts[i] - taken[i]), max(0, left - most) // length)
            taken[i] += more
            left -= more * length
    # Sums that texts can reach, as bits; a length's texts join in lots of 1, 2, 4, ...
    reached, lots, within = 1, [], (1 << (left + 1)) - 1
    for i in order[::-1]:
        available, lot = int(counts[i] - taken[i]), 1
        while available and not reached >> left & 1 and 0 < (words := int(lengths[i]) * min(lot, available)) <= left:
            if (further := reached | reached << words & within) != reached:
                lots.append((i, min(lot, available), words))
                reached = further
            available -= min(lot, available)
            lot *= 2
    if lots:
        for k in used_lots([words for _, _, words in lots], 1, reached.bit_length() - 1, within)[0]:
            taken[lots[k][0]] += lots[k][1]
    return taken


def mixed(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 1, id_column: str = "doc_id",
          text_column: str = "text", source_column: str = "source", row_column: str | None = None) -> DataFrame:
    """Decide how often each document enters the mix.

    Sources in code point order, null last, take their weights in turn from
    ``weights``, which repeats. One total per source comes to the driver.
    Returns doc_id, size (words), source_size, target (words for its source)
    and copies; texts without words get no copy. A row's copies depend on the
    seed, doc_id and size only; repeated rows count as rows of their own. Where
    ids may be null or repeated, ``row_column`` names a column that tells rows
    apart; it is returned too.
    """
    row = [row_column] if row_column else []
    send_package(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(docs.select(
        *row, F.col(id_column).alias("doc_id"),
        F.size(F.array_remove(F.split(text, r"[ \t-\r]+", -1), "")).cast("long").alias("size"),
        source_key(F.col(source_column)).alias("_source"), uniform_draw(seed, F.col(id_column)).alias("_draw")))
    counts = saved(rows.groupBy("_source", "size").agg(F.count(F.lit(1)).alias("n")))
    sizes = {r["_source"]: r["words"]
             for r in counts.groupBy("_source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    ordered = sorted(sizes, key=lambda s: (s == "", s))
    targets = budgets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(ordered)}, most)

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        source = table["_source"].iloc[0]
        lengths, n = table["size"].to_numpy(), table["n"].to_numpy()
        words, target = int((lengths * n).sum()), targets[source]
        passes = int(target // words) if words else 0
        extra = fitted_counts(lengths, n, round(target - passes * words)) if words else np.zeros_like(n)
        return table.assign(passes=passes, extra=extra, source_size=words, target=target)[
            ["_source", "size", "passes", "extra", "source_size", "target"]]

    plan = counts.groupBy("_source").applyInPandas(
        fit, "_source string, size long, passes long, extra long, source_size long, target double")
    ranked = with_rank(rows, ["_source", "size"], "_draw", ["doc_id", *row], "_rank", "_of")
    copies = F.when(F.col("size") == 0, F.lit(0)).otherwise(
        F.col("passes") + (F.col("_rank") < F.col("extra")).cast("int"))
    return (ranked.join(plan, ["_source", "size"])
            .select(*row, "doc_id", "size", "source_size", "target", copies.cast("long").alias("copies")))


def document_mix(spark, table_dir: str) -> DataFrame:
    """Words taken from every stored document when its sources are weighted 1, 2, 3 in turn."""
    mix = mixed(spark.read.parquet(f"{table_dir}/documents.parquet"), [1.0, 2.0, 3.0])
    return mix.withColumn("taken", F.col("size") * F.col("copies"))
