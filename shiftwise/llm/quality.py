"""Quality rules on documents, with verdicts on whole hosts.

Everything here is built from DataFrame functions. One pass measures every
whole text; the measures (a few numbers per document) are saved once. Rule
failures are then summed by host, each host's failure rate is shrunk towards
the rate of all hosts by a beta prior fitted to the hosts themselves, and
hosts that fail a rule too often lose all their documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.common import WHITE_SPACE, saved, small_broadcast, source_key

#: Rules that count against a document's host.
HOST_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "5 * n_dup_lines > n_words",
    "odd_words": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
#: Rules that also reject the document itself.
OWN_RULES = ["too_short", "repetitive"]


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source", carried: bool = False) -> DataFrame:
    """Measure every whole text; a null text counts as empty.

    Returns doc_id, host (see ``source_key``) and the measures: n_words,
    word_chars (code points in words), n_symbols (characters of
    ``#*$%&|<>``), n_dup_lines (lines with a word, equal to an earlier line)
    and n_repeat_words (words inside 8-word windows that occur at least twice
    in the text, the first occurrence included). With ``carried``, document
    holds the whole row of ``docs`` besides.
    """
    text, lines = F.col("_text"), F.col("_lines")
    keys = ["doc_id", "host", *["document"] * carried]
    out = docs.select(F.col(id_column).alias("doc_id"), source_key(F.col(source_column)).alias("host"),
                      *[F.struct(*docs.columns).alias("document")] * carried,
                      F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    out = out.select(
        *keys,
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0).alias("_lines"),
        F.array_remove(F.split(text, r"[ \t-\r]+", -1), "").alias("_words"))
    out = out.select(*keys, "word_chars", "n_symbols",
                     (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                     F.size("_words").cast("long").alias("n_words"),
                     F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"))
    # Hashes of 8-word windows: of pairs, then of pairs of pairs, then of pairs of those.
    h = F.col("_h")
    for step in (1, 2, 4):
        out = out.withColumn("_h", F.zip_with(h, F.slice(h, F.lit(step + 1), F.size(h)), lambda a, b: F.xxhash64(a, b)))
    out = out.withColumn("_h", F.slice(h, F.lit(1), F.greatest(F.size(h) - 7, F.lit(0))))
    # Only texts with a repeated window are looked at further: sorted by hash, equal windows are neighbours.
    out = out.withColumn("_h", F.when(
        F.size(F.array_distinct(h)) < F.size(h),
        F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
    out = out.withColumn("_h", F.zip_with(
        h, F.slice(h, F.lit(2), F.size(h)),
        lambda a, b: F.struct(a["i"].alias("i"), F.coalesce(a["h"] == b["h"], F.lit(False)).alias("next"))))
    out = out.withColumn("_h", F.array_sort(F.filter(F.zip_with(
        h, F.concat(F.array(F.lit(False)), F.transform(h, lambda x: x["next"])),
        lambda a, before: F.when(a["next"] | before, a["i"])), lambda i: i.isNotNull())))
    # A repeated window adds the words up to the next one, 8 at most.
    added = F.zip_with(h, F.slice(h, F.lit(2), F.size(h)), lambda a, b: F.least(F.lit(8), F.coalesce(b - a, F.lit(8))))
    return out.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))).drop("_h")


def host_rates(failures: DataFrame, rules: list[str]) -> DataFrame:
    """Each host's failure rates, shrunk by a beta prior fitted to all hosts.

    ``failures`` holds host and one boolean per rule. The prior's mean is the
    rate over all documents; its strength follows from how much the hosts'
    rates vary (method of moments), so that a host with few documents stays
    close to the mean. Returns host, n_docs and one rate per rule.
    """
    hosts = failures.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), *[F.count_if(F.col(r)).alias(r) for r in rules])
    shares = {r: F.col(r) / F.col("n_docs") for r in rules}
    prior = hosts.agg(
        *[(F.sum(r) / F.sum("n_docs")).alias(f"{r}_mean") for r in rules],
        *[F.coalesce(F.var_samp(shares[r]), F.lit(0.0)).alias(f"{r}_var") for r in rules])
    shrunk = []
    for r in rules:
        mean, var = F.col(f"{r}_mean"), F.col(f"{r}_var")
        # Hosts that hardly differ, or a single one, get a prior of a thousand documents.
        strength = F.coalesce(F.greatest(F.lit(1.0), F.least(
            F.lit(1000.0), F.try_divide(mean * (1 - mean), var) - 1)), F.lit(1000.0))
        shrunk.append(((F.col(r) + strength * mean) / (F.col("n_docs") + strength)).alias(r))
    return hosts.join(F.broadcast(prior)).select("host", "n_docs", *shrunk)  # the prior is one row


def rejected_hosts(stats: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Hosts one of whose shrunk failure rates exceeds ``max_rate``."""
    failures = stats.select("host", *[F.expr(rule).alias(name) for name, rule in HOST_RULES.items()])
    worst = reduce(lambda a, b: a | b, [F.col(r) > max_rate for r in HOST_RULES])
    return host_rates(failures, list(HOST_RULES)).where(worst).select("host")


def fails_itself() -> Column:
    """Whether a document fails one of ``OWN_RULES``, whatever its host."""
    return reduce(lambda a, b: a | b, [F.expr(HOST_RULES[r]) for r in OWN_RULES])


def judged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           source_column: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Measure and judge every document.

    A document is kept unless it has fewer than 20 words, more than 30% of
    its words lie in repeated 8-word windows, or its host is rejected (see
    ``rejected_hosts``). Null sources are one host. Returns doc_id, the
    measures, base_failed, host_rejected and kept; repeated rows stay
    repeated, an empty table gives an empty result.
    """
    stats = saved(measured(docs, id_column, text_column, source_column))
    rejected = small_broadcast(saved(rejected_hosts(stats, max_rate).withColumn("host_rejected", F.lit(True))))
    return (stats.join(rejected, "host", "left")
            .withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
            .withColumn("base_failed", fails_itself())
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
            .drop("host"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with all their columns.

    Texts are measured twice instead of being shuffled to meet their verdicts.
    Rows are dropped by exploding a null: the planner would move a filter below
    the measures and work them out again for every use in it.
    """
    rejected = small_broadcast(saved(rejected_hosts(measured(docs))))
    kept = measured(docs, carried=True).select(
        "host", F.explode(F.when(~fails_itself(), F.array("document"))).alias("document"))
    return kept.join(rejected, "host", "left_anti").select("document.*")


def document_quality(spark, table_dir: str) -> DataFrame:
    """Quality measures and verdict of every stored document."""
    return judged(spark.read.parquet(f"{table_dir}/documents.parquet"))
