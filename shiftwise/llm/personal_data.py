"""Finding and masking personal data in texts.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers,
and long random strings such as keys and passwords. These seeds then teach the contexts that personal data stands in: a context
(the two words before) is trusted when nearly all identifiers that follow it
are known, and an unknown identifier becomes known when trusted contexts
precede it. A few rounds of this over the graph of contexts and identifiers
find identifiers of other forms. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.common import saved

#: Kinds of personal data in the order in which they are listed. Possessive quantifiers and the looks
#: behind keep the search linear on long runs; they match what the plain patterns match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_NUMBER = r"[0-9]++(?:-++[0-9]++)*+(?![A-Za-z]|[-_./+@]++[A-Za-z0-9])"
_IN_BRACKETS = r"\([0-9]{1,5}\)[ -]?"
#: Groups of digits with single spaces, hyphens or brackets between them, or words that hold a digit, with signs inside them.
OTHER = (rf"(?<![A-Za-z0-9])(?:(?:{_IN_BRACKETS})?{_NUMBER}(?:(?:[ -]?{_IN_BRACKETS}| ){_NUMBER})*+"
         r"|(?=[A-Za-z_./+@-]*+[0-9])[A-Za-z0-9]++(?:[-_./+@]++[A-Za-z0-9]++)*+)")
#: Keys, tokens and passwords: long runs of letters and digits, at least three of each. They are seeds too, listed last.
SECRET = r"^(?=(?:[A-Za-z]*[0-9]){3})(?=(?:[0-9]*[A-Za-z]){3})[A-Za-z0-9]{16,}$"
KINDS = [*PATTERNS, "secret"]
#: Characters before a match that its context is taken from, and a word that stands before the text's first one.
CONTEXT_CHARS, TEXT_START = 80, "\x02"
#: Digits that an identifier of unknown form has at least.
LEAST_DIGITS = 5


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    # Luhn: from the right, every second digit counts twice, less 9 if above 9.
    backwards = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), lambda d: d.cast("int"))
    luhn = F.aggregate(F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)),
                       F.lit(0), lambda total, d: total + d) % 10 == 0
    part = r"0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
    return (F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(14, 19), luhn).otherwise(F.lit(False)))
            .when(kind == "phone", F.length(digits).between(10, 15))
            .when(kind == "other", F.length(digits) >= LEAST_DIGITS)
            .otherwise(F.lit(True)))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches, each with the length of the text since the match before and the two words before it."""
    def end_of(value: Column) -> Column:
        return F.right(value, F.lit(CONTEXT_CHARS))

    # Two matches have a character between them, so that half as many matches reach back far enough.
    most = CONTEXT_CHARS // 2 + 1

    def match(parts: Column, value: Column, i: Column) -> Column:
        gap = F.get(parts["gaps"], i)
        earlier = F.array_join(F.slice(parts["ends"], F.greatest(i - most + 1, F.lit(1)), F.least(i, F.lit(most))), "")
        before = end_of(F.concat(F.when(i <= most, f"{TEXT_START} ").otherwise(""), earlier, end_of(gap)))
        return F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), value.alias("value"),
                        F.lower(F.regexp_extract(before, r"(?:^|\s)(\S+\s+\S+)\s*$", 1)).alias("context"))

    # Arrays of one element: what a lambda's argument holds is worked out once, not again for every match.
    parts = F.array(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
                             F.split(text, pattern, -1).alias("gaps")))
    parts = F.transform(parts, lambda p: F.struct(p["values"].alias("values"), p["gaps"].alias("gaps"), F.zip_with(
        p["gaps"], p["values"], lambda g, v: end_of(F.concat(end_of(g), F.coalesce(v, F.lit(""))))).alias("ends")))
    return F.flatten(F.transform(parts, lambda p: F.transform(p["values"], lambda v, i: match(p, v, i))))


def _occurrences(rows: DataFrame) -> DataFrame:
    """One row for each valid match: _row, kind, value, context, start and end in code points."""
    order = Window.partitionBy("_row", "kind").orderBy("place")
    found = rows.select("_row", F.posexplode("_found").alias("place", "m")).select("_row", "place", "m.*")
    return (found.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(order))
            .withColumn("start", F.col("end") - F.length("value"))
            .withColumn("kind", F.when((F.col("kind") == "other") & F.col("value").rlike(SECRET), "secret").otherwise(F.col("kind")))
            .where(_valid(F.col("kind"), F.col("value"))).drop("gap", "place"))


def learnt_identifiers(seeds: DataFrame, unknown: DataFrame, rounds: int = 2, least_known: int = 3,
                       trusted: float = 0.9) -> DataFrame:
    """Unknown values that the contexts of known ones make known: value and kind.

    A context's score for a kind is its known values of the kind over all its
    values plus one half; below ``least_known`` known values it has none. A
    value's score joins those of its contexts as independent evidence.
    """
    edges = saved(seeds.select("context", "value", "kind").unionByName(
        unknown.select("context", "value", F.lit(None).cast("string").alias("kind")))
        .where("context != ''").distinct())
    known = edges.where("kind is not null").select("value", "kind").distinct()
    for _ in range(rounds):
        labelled = edges.drop("kind").distinct().join(known, "value", "left")
        all_values = labelled.groupBy("context").agg(F.count_distinct("value").alias("n"))
        scores = (labelled.where("kind is not null").groupBy("context", "kind").agg(F.count(F.lit(1)).alias("k"))
                  .where(F.col("k") >= least_known).join(all_values, "context")
                  .withColumn("score", F.col("k") / (F.col("n") + 0.5)).where("score > 0.5"))
        open_edges = labelled.where("kind is null").select("context", "value")
        evidence = (open_edges.join(scores, "context").groupBy("value", "kind")
                    .agg((1 - F.exp(F.sum(F.log(1 - F.col("score"))))).alias("score")).where(F.col("score") >= trusted))
        best = evidence.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
        known = saved(known.unionByName(best))
    return known.join(edges.where("kind is not null").select("value").distinct(), "value", "left_anti")


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the personal data of every whole text.

    Returns one row per document: doc_id and spans, an array of kind, start,
    end (code points, end exclusive) and seed (found by one of ``PATTERNS``),
    sorted by start and then by kind. Null, empty and clean texts
    have no spans; repeated rows stay repeated.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    found = F.concat(*[_matches(text, kind, pattern) for kind, pattern in {**PATTERNS, "other": OTHER}.items()])
    none = F.array().cast("array<struct<kind:string,gap:int,value:string,context:string>>")
    rows = saved(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("_text")).select(
        "doc_id", F.when(text.rlike("[0-9@]"), found).otherwise(none).alias("_found")))
    rows = rows.withColumn("_row", F.monotonically_increasing_id())  # fixed, as the rows are stored
    every = saved(_occurrences(rows.where(F.size("_found") > 0)))
    # An unknown identifier that touches a seed is a part of it.
    by_start = Window.partitionBy("_row").orderBy("start", F.col("end").desc(), F.col("kind") == "other")
    touched = F.coalesce(F.max(F.when(F.col("kind") != "other", F.col("end"))).over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) > F.col("start")
    next_seed = F.min(F.when(F.col("kind") != "other", F.col("start"))).over(
        by_start.rowsBetween(1, Window.unboundedFollowing))
    unknown = every.withColumn("_touched", touched | (F.coalesce(next_seed, F.col("end")) < F.col("end"))).where(
        "kind = 'other' and not _touched").drop("_touched")
    seeds = every.where("kind != 'other'")
    learnt = learnt_identifiers(seeds, unknown)
    spans = seeds.select("_row", "kind", "start", "end", F.col("kind").isin(*PATTERNS).alias("seed")).unionByName(
        unknown.drop("kind").join(learnt, "value").select("_row", "kind", "start", "end", F.lit(False).alias("seed")))
    place = reduce(lambda c, k: c.when(F.col("kind") == k[1], k[0]), enumerate(KINDS), F.when(F.lit(False), -1))
    listed = spans.groupBy("_row").agg(F.array_sort(F.collect_list(
        F.struct("start", place.alias("place"), "end", "kind", "seed"))).alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,place:int,end:bigint,kind:string,seed:boolean>>")
    return rows.select("doc_id", "_row").join(listed, "_row", "left").select(
        "doc_id", F.transform(F.coalesce("spans", empty), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["seed"].alias("seed"))).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one mask."""
    # A span's text begins where all spans before it have ended.
    ends = F.aggregate(spans, F.array(F.lit(0).cast("long")), lambda seen, s: F.concat(
        seen, F.array(F.greatest(F.element_at(seen, -1), s["end"]))))
    parts = F.zip_with(spans, ends, lambda s, end: F.when(s.isNull(), F.substring(text, end + 1, F.length(text)))
                       .when(s["start"] < end, F.lit(""))
                       .otherwise(F.concat(F.substring(text, end + 1, s["start"] - end), F.lit("["), s["kind"], F.lit("]"))))
    return F.array_join(parts, "")


def document_personal_data(spark, table_dir: str) -> DataFrame:
    """Personal data of every stored document: counts by kind, all spans, and a digest of the seeds' spans."""
    found = personal_data(spark.read.parquet(f"{table_dir}/documents.parquet"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    seeds = F.filter("spans", lambda s: s["seed"])
    kinds = F.transform(seeds, lambda s: s["kind"])

    def number(kind: str) -> Column:
        return F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, PATTERNS),
        F.sha2(joined(seeds), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
