"""Judging urls by block and allow rules on hosts and paths.

Reversing a host's labels turns "this host and all its subdomains" into a
prefix, and so into an interval of sorted keys. Urls and rules are sorted by
such keys together; one pass over the sorted rows keeps the rules whose
intervals are open on a stack. Keys end in the row's id, so that the urls of a
host that holds a large share of all rows spread over many tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.common import send_package, shuffle_width

#: Keys sampled for each partition to find evenly filled key ranges.
SAMPLED_KEYS = 40


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host: Column) -> Column:
    """The host's labels, last first, each followed by a character that sorts before all in labels."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "\x01"), F.lit("\x01"))


class OpenRules:
    """The stack of rules whose hosts hold the current key, by host and path."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def advance(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        held = self.stack[-1][1]
        held[path] = min(held.get(path, (rule, verdict)), (rule, verdict), key=lambda r: (r[1] != "block", r[0]))

    def longest(self, path: str) -> tuple[str, str] | None:
        """The longest rule whose path begins ``path``; among equally long ones, that of the longest host."""
        best: tuple[str, str] | None = None
        for _, held in reversed(self.stack):
            if len(held) <= len(path):
                fitting = [rule for begin, rule in held.items() if path.startswith(begin)]
            else:
                fitting = [held[path[:n]] for n in range(len(path) + 1) if path[:n] in held]
            for rule in fitting:
                if best is None or len(rule[0]) > len(best[0]):
                    best = rule
        return best


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id",
                 url_column: str = "url") -> DataFrame:
    """Judge every url by the longest rule that fits it.

    ``rules`` has rule (host and path, such as ``example.com/de/``; the path
    begins at the first slash) and verdict (block or allow). A rule fits its
    host and all subdomains if the url's path starts with the rule's. Equal
    rules with different verdicts block. Returns the id as page_id, host,
    path, rule (null if none fits) and verdict (``default`` if none fits).
    Repeated rows stay repeated; null urls have an empty host and path.
    """
    spark = pages.sparkSession
    send_package(spark)
    host, path = host_and_path(F.col("_url"))
    urls = (pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("_url"))
            .select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("_key", F.concat(host_key(F.col("host")), F.lit("\x00"),
                                         F.hex(F.xxhash64(F.col("page_id"), F.col("path"))))))
    # Bounds between key ranges, from a sample whose size follows the number of partitions only.
    width = shuffle_width(spark)
    share = min(1.0, SAMPLED_KEYS * width / max(1, urls.count()))
    sample = sorted(r[0] for r in urls.select("_key").sample(share, seed=1).toLocalIterator())
    bounds = sorted({sample[len(sample) * n // (2 * width)] for n in range(1, 2 * width)} if sample else set())

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: bisect_right(bounds, key)).astype("int32")

    @F.pandas_udf("array<int>")
    def ranges_of(begins: pd.Series) -> pd.Series:  # all that hold keys beginning like this
        return begins.map(lambda key: list(range(bisect_right(bounds, key), bisect_right(bounds, key + "\U0010ffff") + 1)))

    rule = F.regexp_extract("rule", r"^([^/]*)(.*)$", 1)
    given = rules.where("rule is not null and verdict is not null").select(
        F.lit(None).cast("long").alias("page_id"), F.col("verdict").alias("host"),
        F.regexp_extract("rule", r"^([^/]*)(.*)$", 2).alias("path"), host_key(F.lower(rule)).alias("_key"),
        F.col("rule").alias("_rule"))
    rows = urls.withColumn("_rule", F.lit(None).cast("string")).withColumn("_range", range_of("_key")).unionByName(
        given.withColumn("_range", F.explode(ranges_of("_key"))))

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, rules_open = None, OpenRules()
        for batch in batches:
            kept, found = [], []
            for place, (key, at, path, rule, verdict) in enumerate(zip(
                    batch["_key"], batch["_range"], batch["path"], batch["_rule"], batch["host"], strict=True)):
                if at != current:
                    current, rules_open = at, OpenRules()
                rules_open.advance(key)
                if rule is not None:
                    rules_open.add(key, path, rule, verdict)
                else:
                    kept.append(place)
                    found.append(rules_open.longest(path) or (None, default))
            if not kept:
                continue  # a batch of rules only
            out = batch.iloc[kept][["page_id", "host", "path"]]
            yield out.assign(page_id=out["page_id"].astype("Int64"), rule=[r for r, _ in found],
                             verdict=[v for _, v in found])

    return (rows.repartition(width, "_range").sortWithinPartitions("_range", "_key", F.col("_rule").isNull())
            .mapInPandas(sweep, "page_id long, host string, path string, rule string, verdict string"))


#: The rules that stored pages are judged by.
PAGE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_verdicts(spark, table_dir: str) -> DataFrame:
    """Block or allow every stored page by ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    return url_verdicts(spark.read.parquet(f"{table_dir}/pages.parquet"), rules)
