"""Callout requests, the offers made to cover them, and whom to ask next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.dates import calendar_day
from shiftwise.functions.numbers import ratio
from shiftwise.operators.coverage import at_positions


def fill_times(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Requests per week, facility and unit, how many were filled, and the hours that took.

    A request is filled when the last of the people it needs accepts; each
    person counts from their first dated acceptance. Requests without a date
    or a need of at least one are left out.
    """
    wanted = requests.where(F.col("Date").isNotNull() & (F.col("Number_Needed") >= 1))
    accepted = (offers.where((F.col("answer") == "accepted") & F.col("answered_at").isNotNull())
                .groupBy("request_id", "SSN").agg(F.min("answered_at").alias("filled_at")))
    in_turn = Window.partitionBy("request_id").orderBy("filled_at")
    last = accepted.withColumn("Number_Needed", F.row_number().over(in_turn)).drop("SSN")
    took = F.col("filled_at") - F.col("Date")
    hours = (F.extract(F.lit("DAY"), took) * 24 + F.extract(F.lit("HOUR"), took) + F.extract(F.lit("MINUTE"), took) / 60
             + F.extract(F.lit("SECOND"), took).cast("double") / 3600)
    day = calendar_day(F.col("Date"))
    return (wanted.join(last, ["request_id", "Number_Needed"], "left").withColumn("hours", hours)
            .groupBy(F.date_sub(day, F.weekday(day)).alias("week_start"), "Facility", "Unit")
            .agg(F.count(F.lit(1)).alias("requests"), F.count("filled_at").alias("filled"),
                 F.avg("hours").alias("mean_hours"), F.median("hours").alias("median_hours")))


def acceptance(offers: DataFrame, roster: DataFrame) -> DataFrame:
    """Requests each person was offered, and how many they accepted, declined or left unanswered.

    Several offers of a request to one person count once: as accepted if any
    was, else as declined if any was. ``roster`` has one row per person.
    """
    def any_answer(answer: str):
        return F.coalesce(F.bool_or(F.col("answer") == answer), F.lit(False))

    asked = offers.groupBy("SSN", "request_id").agg(any_answer("accepted").alias("yes"), any_answer("declined").alias("no"))
    people = asked.groupBy("SSN").agg(
        F.count(F.lit(1)).alias("offered"), F.count_if("yes").alias("accepted"),
        F.count_if(~F.col("yes") & F.col("no")).alias("declined"), F.count_if(~F.col("yes") & ~F.col("no")).alias("unanswered"))
    return people.join(roster.select("SSN", "FName", "LName", "Credentials"), "SSN", "left").select(
        "SSN", "FName", "LName", "Credentials", "offered", "accepted", "declined", "unanswered",
        ratio(F.col("accepted"), F.col("offered")).alias("acceptance_rate"))


#: Days from 1900 on are numbered below 2 ** DAY_LEVELS, which reaches the year 2258.
DAY_LEVELS = 17


def _day_number(day: Column) -> Column:
    return F.greatest(F.lit(0), F.datediff(day, F.lit("1900-01-01").cast("date")))


def next_to_ask(open_requests: DataFrame, requests: DataFrame, offers: DataFrame, roster: DataFrame, workplaces: DataFrame) -> DataFrame:
    """For each open request, the people to ask next: as many as it still needs, those who accept most often first.

    Candidates have the request's Shift and Unit, work at its Facility and are
    available by its day. Who was asked for it already, or has accepted another
    request of that day, is left out. ``roster`` has one row per person;
    ``open_requests`` has still_needed. Requests without a date get nobody.

    Requests and people are not paired. Requests of the same day and place
    share one list of free people, as long as any of them can use. Spans of 1,
    2, 4, ... days cut the days up to that day into at most DAY_LEVELS spans,
    and the people who become available in a span are ranked once. Of each span
    a list sees only the first few: as many as it holds, plus one for each of
    the span's people who are busy on the day.
    """
    place = ["Shift", "Unit", "Facility"]
    list_keys, span = ["day", *place], [*place, "_level", "_span"]
    rates = acceptance(offers, roster).select("SSN", "acceptance_rate")
    works_at = workplaces.where("Facility is not null").select("SSN", "Facility").distinct()
    people = roster.where("DateAvailable is not null").join(works_at, "SSN").join(rates, "SSN", "left").select(
        *place, "SSN", "acceptance_rate", _day_number(F.col("DateAvailable")).alias("_day")).checkpoint()
    best_first = [F.col("acceptance_rate").desc_nulls_last(), F.col("SSN")]
    levels = F.explode(F.sequence(F.lit(0), F.lit(DAY_LEVELS - 1))).alias("_level")
    ranked = people.select("*", levels).withColumn("_span", F.expr("shiftright(_day, _level)")).withColumn(
        "position", F.row_number().over(Window.partitionBy(*span).orderBy(*best_first)).cast("bigint"))

    asked = offers.select("request_id", "SSN").distinct()
    left_out = asked.groupBy("request_id").agg(F.count(F.lit(1)).alias("_asked"))
    wanted = open_requests.select("request_id", calendar_day(F.col("Date")).alias("day"), *place, "still_needed").where("day is not null").join(
        left_out, "request_id", "left").withColumn("_looks_at", F.col("still_needed") + F.coalesce("_asked", F.lit(0))).drop("_asked").checkpoint()

    # The days before the end of a day: one span for each bit of their number. A person's first day lies in the span of
    # the highest bit in which the two numbers differ.
    days = (_day_number(F.col("day")) + 1).alias("_days")
    busy = offers.where("answer = 'accepted'").join(requests.select("request_id", calendar_day(F.col("Date")).alias("day")), "request_id").select(
        "day", "SSN").distinct()
    busy_there = busy.select("day", "SSN", days).join(people, "SSN").where("_day < _days").groupBy(
        *list_keys, F.expr("length(bin(_day ^ _days)) - 1").alias("_level")).agg(F.count(F.lit(1)).alias("_busy"))
    lists = wanted.groupBy(*list_keys).agg(F.max("_looks_at").alias("_length")).select("*", days)
    seen = lists.select("*", levels).where("shiftright(_days, _level) % 2 = 1").withColumn("_span", F.expr("shiftright(_days, _level) - 1")).join(
        busy_there, [*list_keys, "_level"], "left")
    depth = F.col("_length") + F.coalesce("_busy", F.lit(0))
    free = at_positions(seen, ranked, span, F.lit(1).cast("bigint"), depth).join(busy, ["day", "SSN"], "left_anti")
    listed = free.withColumn("_place", F.row_number().over(Window.partitionBy(*list_keys).orderBy(*best_first))).where(
        "_place <= _length").select(*list_keys, "_place", "SSN", "acceptance_rate")
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy("_place"))
    chosen = wanted.join(listed, list_keys).where("_place <= _looks_at").join(asked, ["request_id", "SSN"], "left_anti").withColumn(
        "rank", rank).where("rank <= still_needed")
    return chosen.join(roster.select("SSN", "FName", "LName", "Phone"), "SSN").select(
        "request_id", "rank", "SSN", "FName", "LName", "Phone", "acceptance_rate")
