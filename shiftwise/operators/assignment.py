"""Assigning people to open shifts at any of the facilities where they work.

Who works at one facility only can serve no other, so these people fill its
places first. What they leave open goes to people of several facilities, as a
largest flow from people to places: for each day, shift and unit, people who
work at the same facilities are counted together, so the flow's size depends on
the number of such sets of facilities and not on that of people.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.operators.coverage import SLOT_KEYS, assign_open_shifts, at_positions, slot_coverage, with_positions

ASSIGNMENT_COLUMNS = [*SLOT_KEYS, "Facility", "SSN"]
FLOWS = "array<struct<places: array<string>, Facility: string, first: bigint, last: bigint>>"

# Executors get this module's functions with the job and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def largest_flow(groups: Sequence[tuple[Sequence[str], int]], needs: Sequence[tuple[str, int]]) -> list[tuple]:
    """Send as many people as possible to places.

    ``groups`` are (places, people): each of these people can go to one of
    ``places``. ``needs`` are (place, people needed); other places need nobody.
    Returns tuples (places, place, first, last): which people of a group go
    there, numbered from 1.
    """
    left, closed = dict(needs), set()
    sent = [{place: 0 for place in places if place in left} for places, _ in groups]
    for start, (_, idle) in enumerate(groups):
        while idle:
            # Search for a place with room, nearest first. On a full place, people of other groups can give way
            # and go elsewhere: ``gives_up`` names the place that a group leaves, ``taken_by`` the group that comes.
            gives_up, taken_by, queue, free = {start: None}, {}, [start], None
            for group in queue:
                for place in sent[group]:
                    if place not in taken_by and place not in closed:
                        taken_by[place] = group
                        if left[place]:
                            free = place
                            break
                        others = [g for g, flows in enumerate(sent) if flows.get(place) and g not in gives_up]
                        gives_up.update(dict.fromkeys(others, place))
                        queue += others
                if free is not None:
                    break
            if free is None:
                closed.update(taken_by)  # full, and whoever is there can go to no place with room
                break
            moves, place = [], free
            while place is not None:
                group = taken_by[place]
                moves.append((group, place, gives_up[group]))
                place = gives_up[group]
            people = min(idle, left[free], *[sent[g][old] for g, _, old in moves if old is not None])
            for group, place, old in moves:
                sent[group][place] += people
                if old is not None:
                    sent[group][old] -= people
            left[free] -= people
            idle -= people
    result = []
    for (places, _), flows in zip(groups, sent, strict=True):
        last = 0
        for place, people in flows.items():
            if people:
                result.append((list(places), place, last + 1, last + people))
                last += people
    return result


def assign_across_facilities(slots: DataFrame, roster: DataFrame, workplaces: DataFrame) -> DataFrame:
    """Assign people to open places so that each day as many as possible are filled and nobody is booked twice.

    ``slots`` has one row per day, Shift, Unit and Facility with its
    unfilled_needed; ``roster`` one row per person; ``workplaces`` pairs of SSN
    and Facility, which may repeat. A person fits slots of their own Shift and
    Unit from DateAvailable on, at facilities where they work; null fits
    nothing. Returns day, Shift, Unit, Facility and SSN.
    """
    slots = slots.where(F.col("Facility").isNotNull() & (F.col("unfilled_needed") > 0)).checkpoint()
    homes = workplaces.where("Facility is not null").groupBy("SSN").agg(F.sort_array(F.collect_set("Facility")).alias("places"))
    people = roster.join(homes, "SSN").select(
        "SSN", "FName", "LName", "Shift", "Unit", "places", "DateAvailable", "HrsThisYear", "AvgWeeklyHrs").checkpoint()
    tied, flexible = people.where("size(places) = 1").withColumn("Facility", F.col("places")[0]), people.where("size(places) > 1")
    filled = assign_open_shifts(slots, tied, "Facility").select(*ASSIGNMENT_COLUMNS)

    needs = slot_coverage(slots, tied, "Facility").where("gap > 0").groupBy(*SLOT_KEYS).agg(
        F.collect_list(F.struct("Facility", "gap")).alias("needs"), F.sum("gap").alias("unfilled_needed")).checkpoint()
    kinds = needs.join(flexible.select("Shift", "Unit", "places").distinct(), ["Shift", "Unit"]).where(
        F.arrays_overlap("places", "needs.Facility")).select(*SLOT_KEYS, "places", "unfilled_needed")
    groups = slot_coverage(kinds, flexible, "places").where("available_staff > 0").groupBy(*SLOT_KEYS).agg(
        F.collect_list(F.struct("places", "available_staff")).alias("groups"))
    flow = F.udf(lambda groups, needs: largest_flow(groups, needs), FLOWS)
    sent = groups.join(needs, SLOT_KEYS).select(*SLOT_KEYS, F.explode(flow("groups", "needs")).alias("flow")).select(*SLOT_KEYS, "flow.*")
    # Longest-available people have the first numbers, so those who are there on a day are the first of their kind.
    ranked = with_positions(flexible, "places").select("Shift", "Unit", "places", "position", "SSN")
    return filled.unionByName(at_positions(sent, ranked, ["Shift", "Unit", "places"], F.col("first"), F.col("last")).select(*ASSIGNMENT_COLUMNS))
