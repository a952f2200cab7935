"""Assigning people across facilities fills as many places as an exact matching."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shiftwise.operators.assignment import assign_across_facilities, largest_flow
from shiftwise.operators.coverage import open_slots
from shiftwise.operators.enrich import enrich_callouts
from shiftwise.operators.callouts import unfilled
from shiftwise.operators.roster import latest_per_person
from shiftwise.plans import reports
from shiftwise.sources import tables as tb

PEOPLE = ("SSN string, FName string, LName string, Shift string, Unit string, DateAvailable date, HrsThisYear bigint, "
          "AvgWeeklyHrs bigint")
SLOTS = "day date, Shift string, Unit string, Facility string, unfilled_needed bigint"


def most_filled(people: list[list[str]], needs: dict[str, int]) -> int:
    """Size of a largest matching, found by letting one person after the other look for a place."""
    seats = [(place, i) for place, need in needs.items() for i in range(need)]
    taken: dict = {}

    def settle(person: int, seen: set) -> bool:
        for seat in seats:
            if seat[0] in people[person] and seat not in seen:
                seen.add(seat)
                if seat not in taken or settle(taken[seat], seen):
                    taken[seat] = person
                    return True
        return False

    return sum(settle(person, set()) for person in range(len(people)))


def test_flows_are_as_large_as_matchings():
    draw = random.Random(7)
    for _ in range(300):
        needs = {place: draw.randint(1, 4) for place in "ABCDE"[:draw.randint(1, 5)]}
        groups = Counter(tuple(sorted(draw.sample(sorted(needs), draw.randint(1, len(needs))))) for _ in range(draw.randint(0, 12)))
        flows, went = largest_flow(list(groups.items()), list(needs.items())), Counter()
        for places, place, first, last in flows:
            assert place in places and 1 <= first <= last <= groups[tuple(places)]
            went[place] += last - first + 1
        numbers = [(tuple(p), n) for p, _, first, last in flows for n in range(first, last + 1)]
        assert len(set(numbers)) == len(numbers) and all(went[p] <= n for p, n in needs.items())
        assert len(numbers) == most_filled([list(p) for p, n in groups.items() for _ in range(n)], needs)


def test_places_that_need_nobody_are_left_alone():
    assert largest_flow([(["A", "B"], 3), (["B", "C"], 2)], [("A", 1)]) == [(["A", "B"], "A", 1, 1)]


def check(rows, slots, people, workplaces) -> None:
    """Every rule holds, and each day has as many rows as an exact matching."""
    places = defaultdict(set)
    for ssn, facility in workplaces:
        places[ssn].add(facility)
    staff = {p.SSN: p for p in people}
    need = {(s.day, s.Shift, s.Unit, s.Facility): s.unfilled_needed for s in slots}
    assert len({(r.day, r.SSN) for r in rows}) == len(rows)
    for slot, filled in Counter((r.day, r.Shift, r.Unit, r.Facility) for r in rows).items():
        assert filled <= need[slot]
    for r in rows:
        p = staff[r.SSN]
        assert (p.Shift, p.Unit) == (r.Shift, r.Unit) and p.DateAvailable <= r.day and r.Facility in places[r.SSN]
    groups = defaultdict(dict)
    for (day, shift, unit, facility), n in need.items():
        if facility is not None:
            groups[day, shift, unit][facility] = n
    filled = Counter((r.day, r.Shift, r.Unit) for r in rows)
    by_kind = defaultdict(list)
    for p in people:
        by_kind[p.Shift, p.Unit].append(p)
    for (day, shift, unit), needs in groups.items():
        able = [sorted(places[p.SSN] & needs.keys()) for p in by_kind[shift, unit] if p.DateAvailable and p.DateAvailable <= day]
        assert filled[day, shift, unit] == most_filled([a for a in able if a], needs)


def test_people_go_where_nobody_else_can(spark, tmp_dir):
    day = dt.date(2024, 5, 1)
    slots = spark.createDataFrame([(day, "Day", "ICU", "A", 1), (day, "Day", "ICU", "B", 1), (day, "Day", "ICU", None, 2),
                                   (day, "Day", "TELE", "A", 0)], SLOTS)
    people = spark.createDataFrame([(s, "Ann", None, "Day", "ICU", d, None, None) for s, d in (("X", day), ("Y", day), ("Z", None))], PEOPLE)
    works = spark.createDataFrame([("X", "A"), ("X", "B"), ("X", "B"), ("Y", "A"), ("Y", None), ("Z", "A")], "SSN string, Facility string")
    reports.work_dir(spark)
    got = assign_across_facilities(slots, people, works).collect()
    assert sorted((r.SSN, r.Facility) for r in got) == [("X", "B"), ("Y", "A")]
    assert assign_across_facilities(slots.limit(0), people, works).count() == 0


def test_crowded_days_are_filled_like_an_exact_matching(spark):
    # Made-up people who mostly work at several of four facilities, with too few for the places of early days.
    draw, first = random.Random(3), dt.date(2024, 1, 1)
    slots = spark.createDataFrame([(first + dt.timedelta(days=d), "Day", u, f, draw.randint(0, 4))
                                   for d in range(12) for u in ("ICU", "TELE") for f in "ABCD"], SLOTS)
    people = spark.createDataFrame([(f"{i:03}", "Ann", "Tester", "Day", draw.choice(["ICU", "TELE"]),
                                     first + dt.timedelta(days=draw.randint(0, 14)), draw.randint(250, 560), None) for i in range(40)], PEOPLE)
    works = [(f"{i:03}", f) for i in range(40) for f in draw.sample("ABCD", draw.choice([1, 2, 2, 3]))]
    reports.work_dir(spark)
    got = assign_across_facilities(slots, people, spark.createDataFrame(works, "SSN string, Facility string")).collect()
    check(got, slots.where("unfilled_needed > 0").collect(), people.collect(), works)


def test_stored_shifts_are_filled_like_an_exact_matching(spark, small, odd):
    for root in (small, odd):
        slots = open_slots(unfilled(enrich_callouts(tb.callouts(spark, root), tb.facilities(spark, root), tb.med_units(spark, root))), "Facility")
        people = latest_per_person(tb.staff_roster(spark, root)).where(F.col("SSN").isNotNull())
        works = tb.read_table(spark, root, "staff_facilities").select("SSN", "Facility").collect()
        check(reports.facility_shift_assignment(spark, root).collect(), slots.collect(), people.collect(), works)
