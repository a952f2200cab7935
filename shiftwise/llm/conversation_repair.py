"""Repairing conversations so that roles take turns again.

Rows are kept, given another role, deleted, or preceded by new empty turns, at
the least total cost; among equally cheap repairs, the one whose edits spell
the least text is taken. A dynamic program walks a conversation once. For each
role that a repair may have reached it holds only the best edits so far, as a
linked list whose beginning is shared with other repairs. Every link knows its
ancestors at distances of 1, 2, 4, ... and a rolling hash of all edits before
it, so that two repairs are compared by a search for the first edit in which
they differ.

Long conversations are cut into segments. The best edits of a segment are
found for every role before and after it; these join into the best repair of
the whole. A conversation may thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.common import WHITE_SPACE, saved, send_package, shuffle_width

#: What a row needs: deletion (it is blank, or repeats an earlier one), an end of its last sentence, or nothing.
BLANK, REPEATED, UNFINISHED, WHOLE = range(4)
#: What a repair has reached: nothing yet, a system, a user or an assistant turn. It may end where it is empty or with an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: What follows when a row takes the role due, or a new turn is put in.
DUE = NEXT["u"] | NEXT["a"]
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT, UNFINISHED_COST = 0, 2, 3, 2, 1
LEGAL = {"su", "ua", "au"}
#: Rows in a segment.
SEGMENT_ROWS = 4096
_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class Edits:
    """A list of edits, linked to the list without its last one."""

    __slots__ = ("above", "hash", "label", "length")

    def __init__(self, before: Edits | None, label: str) -> None:
        self.label, self.above = label, []
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * _BASE + hash(label)) % _PRIME if before else 0
        while before:
            self.above.append(before)
            before = before.above[k] if len(before.above) > (k := len(self.above) - 1) else None

    def text(self) -> str:
        labels, at = [], self
        while at.above:
            labels.append(at.label)
            at = at.above[0]
        return "".join(reversed(labels))


def same(a: Edits, b: Edits) -> bool:
    """Whether two lists of one length are equal. Equal hashes are no proof, so the edits are compared up to a shared link."""
    if a.hash != b.hash:
        return False
    while a is not b:
        if a.label != b.label:
            return False
        a, b = a.above[0], b.above[0]
    return True


def precedes(a: Edits, b: Edits) -> bool:
    """Whether the text of ``a`` is less than that of ``b``."""
    x, y = a, b
    while x.length != y.length:  # go back to the same length
        longer, by = (x, x.length - y.length) if x.length > y.length else (y, y.length - x.length)
        longer = longer.above[by.bit_length() - 1]
        x, y = (longer, y) if x.length > y.length else (x, longer)
    if same(x, y):
        return a.length < b.length
    for k in range(len(x.above) - 1, -1, -1):  # go back to the first edits that differ
        if k < len(x.above) and not same(x.above[k], y.above[k]):
            x, y = x.above[k], y.above[k]
    if len(x.label) == len(y.label):
        return x.label < y.label
    # Segments of different length: the rest decides.
    rest = [[], []]
    for labels, at, until in ((rest[0], a, x), (rest[1], b, y)):
        while at.length >= until.length:
            labels.append(at.label)
            at = at.above[0]
    return "".join(reversed(rest[0])) < "".join(reversed(rest[1]))


Best = dict[int, tuple[int, Edits]]


def offer(best: Best, role: int, cost: int, before: Edits, label: str) -> None:
    """Take further edits as the best ones that reach a role, if they are."""
    if role not in best or cost <= best[role][0]:
        edits = Edits(before, label)
        if role not in best or cost < best[role][0] or precedes(edits, best[role][1]):
            best[role] = (cost, edits)


class Repairs:
    """The cheapest edits so far for each role that they may have reached."""

    def __init__(self, role: int) -> None:
        self.best: Best = {role: (0, Edits(None, ""))}
        self._insert()

    def _insert(self) -> None:
        for role in (START, SYSTEM, ASSISTANT, USER):  # more than two new turns in a row are of no use
            if role in self.best:
                offer(self.best, DUE[role], self.best[role][0] + INSERT, self.best[role][1], "I")

    def add(self, initial: str, state: int) -> None:
        """Go on by one row."""
        after: Best = {}
        for role, (cost, edits) in self.best.items():
            offer(after, role, cost + DELETE, edits, "D")
            if state > REPEATED:
                own = cost + UNFINISHED_COST * (state == UNFINISHED)
                if (to := NEXT.get(initial, {}).get(role)) is not None:
                    offer(after, to, own + KEEP, edits, "K")
                offer(after, DUE[role], own + REROLE, edits, "R")
        self.best = after
        self._insert()


def joined(segments: list[dict]) -> tuple[int, str]:
    """Cost and edits of the best repair over a conversation's segments, in order."""
    best: Best = {START: (0, Edits(None, ""))}
    for segment in segments:
        after: Best = {}
        for way in segment["ways"]:
            if way["before"] in best:
                cost, edits = best[way["before"]]
                offer(after, way["after"], cost + way["cost"], edits, way["edits"])
        best = after
    ends = [best[role] for role in (START, ASSISTANT) if role in best]
    cost, edits = ends[0] if len(ends) == 1 or ends[0][0] < ends[1][0] or (
        ends[0][0] == ends[1][0] and precedes(ends[0][1], ends[1][1])) else ends[1]
    return cost, edits.text()


SEGMENT = ("part int, number int, first string, last string, illegal long, "
           "ways array<struct<before:int,after:int,cost:long,edits:string>>")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, number, current, held, whole = TaskContext.get().partitionId(), 0, None, [], False

    def segment() -> dict:
        # Only a conversation that surely begins here can do without the roles before it.
        found = [(role, Repairs(role)) for role in ([START] if whole else range(4))]
        for initial, state in held:
            for _, repairs in found:
                repairs.add(initial, state)
        return {"part": part, "number": number, "first": held[0][0], "last": held[-1][0],
                "illegal": sum(a[0] + b[0] not in LEGAL for a, b in zip(held, held[1:], strict=False)),
                "ways": [{"before": role, "after": after, "cost": cost, "edits": edits.text()}
                         for role, repairs in found for after, (cost, edits) in repairs.best.items()]}

    for batch in batches:
        done = []
        for conv_id, initial, state, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for copy in range(copies):
                if held and (current != conv_id or len(held) == SEGMENT_ROWS):
                    done.append((current, segment()))
                    number, held, whole = number + 1, [], current != conv_id
                current = conv_id
                held.append((initial, min(state, REPEATED) if copy else state))
        yield pa.RecordBatch.from_pylist([{"conv_id": c, "segment": s} for c, s in done], _ARROW)
    if held:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, "segment": segment()}], _ARROW)


_WAY = pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
_ARROW = pa.schema([("conv_id", pa.int64()), ("segment", pa.struct([
    ("part", pa.int32()), ("number", pa.int32()), ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()),
    ("ways", pa.list_(_WAY))]))])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        illegal, costs, audits = [], [], []
        for segments in batch.column(1):
            segments = segments.as_py()
            between = sum(a["last"] + b["first"] not in LEGAL for a, b in zip(segments, segments[1:], strict=False))
            illegal.append(between + sum(s["illegal"] for s in segments))
            cost, audit = joined(segments)
            costs.append(cost)
            audits.append(audit)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()),
                                          pa.array(audits, pa.string())], ["conv_id", "illegal", "cost", "audit"])


def _rows(conversations: DataFrame) -> DataFrame:
    """Conversation rows with what their order and their faults depend on; null roles and texts are one space."""
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.md5("text"))


ORDER = ["conv_id", "turn", "role", "digest"]


def audits(conversations: DataFrame) -> DataFrame:
    """Judge every conversation and find its cheapest repair.

    Takes conv_id, turn, role and text. A conversation's rows stand in the
    order of their turns, null first, and within a turn by role. A row is
    blank, or else repeats the role and text of an earlier one, or else does
    not end in ``.``, ``!`` or ``?``; ``blank``, ``duplicate`` and
    ``truncated`` count such rows. ``gaps`` counts turn numbers that are
    missing between the least and the greatest, ``illegal`` neighbours whose
    roles do not follow each other. Roles count by their first letter.

    A repair makes the roles an optional system turn and pairs of user and
    assistant turns, or leaves nothing. Keeping a row (K) is free, another role
    (R) costs 2, deletion (D) 3 and a new empty turn (I) 2; a row that stays
    without its end costs 1 more. Blank and duplicate rows must go. ``audit``
    lists the edits, ``cost`` is what they cost. Null ids are one
    conversation; an empty table gives an empty result.
    """
    send_package(conversations.sparkSession)
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    state = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), WHOLE).otherwise(UNFINISHED)
    # Equal rows become one with a count, however many there are.
    rows = saved(_rows(conversations).withColumn("state", state).groupBy(*ORDER, "state").agg(F.count(F.lit(1)).alias("copies")))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    seen = rows.where(F.col("state") != BLANK).groupBy("conv_id", "role", "digest").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("turns")).where("turns > 1")
    a, b = rows.alias("a"), seen.alias("b")
    again = (F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.role") == F.col("b.role")) & (F.col("a.digest") == F.col("b.digest")))
    later = F.coalesce(~F.col("a.turn").eqNullSafe(F.col("b.first.turn")), F.lit(False)) & F.col("b.turns").isNotNull()
    rows = saved(a.join(b, again, "left").select("a.*", F.when(later, F.lit(REPEATED)).otherwise(F.col("a.state")).alias("judged")).drop("state"))

    keys = [F.col(name) for name in ORDER]
    segments = (rows.repartitionByRange(shuffle_width(rows.sparkSession), *keys).sortWithinPartitions(*keys)
                .select("conv_id", F.left("role", F.lit(1)).alias("initial"), "judged", "copies")
                .mapInArrow(_segments, f"conv_id long, segment struct<{SEGMENT}>"))
    repairs = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list("segment")).alias("segments")).mapInArrow(
        _joined, "conv_id long, illegal long, cost long, audit string")

    count = F.when(F.col("judged") == REPEATED, F.col("copies")).when(F.col("judged") > REPEATED, F.col("copies") - 1).otherwise(0)
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("judged") == BLANK, F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(count).alias("duplicate"), F.count_if(F.col("judged") == UNFINISHED).alias("truncated"))
    return repairs.alias("r").join(counts.alias("c"), F.col("r.conv_id").eqNullSafe(F.col("c.conv_id"))).select(
        "r.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply the edits that ``audits`` found: conv_id, place (from 0), edit, role and text of every turn that is left or new.

    A conversation's turns come in order, one after the other, from a single
    task, which holds one batch of rows at a time.
    """
    rows = _rows(conversations).withColumn("audit", F.lit(None).cast("string")).unionByName(
        repairs.select("conv_id", "audit"), allowMissingColumns=True)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, at, reached, place = None, "", 0, START, 0
        for batch in batches:
            out: list[tuple] = []

            def put_in() -> None:
                nonlocal at, reached, place
                while at < len(audit) and audit[at] == "I":
                    reached = DUE[reached]
                    out.append((current, place, "I", ROLES[reached], ""))
                    at, place = at + 1, place + 1

            for conv_id, role, text, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if found is not None:  # a conversation's edits come before its rows
                    put_in()
                    current, audit, at, reached, place = conv_id, found, 0, START, 0
                    continue
                put_in()
                if (edit := audit[at]) != "D":
                    reached = DUE[reached] if edit == "R" else NEXT[role[:1]][reached]
                    out.append((conv_id, place, edit, ROLES[reached] if edit == "R" else role, text))
                    place += 1
                at += 1
                if at + 2 >= len(audit) and not audit[at:].strip("I"):
                    put_in()  # after the last row
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(_TURN.types)], schema=_TURN)

    return (rows.repartition(shuffle_width(rows.sparkSession), "conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])
            .select("conv_id", "role", "text", "audit").mapInArrow(apply, "conv_id long, place long, edit string, role string, text string"))


_TURN = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def turn_digests(turns: DataFrame) -> DataFrame:
    """Hex SHA-256 of each conversation's turns, as ``role:text`` in lines; takes the rows of ``repaired_turns`` as they come."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, begun = None, sha256(), False
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if begun:
                        done.append((current, held.hexdigest()))
                    current, held, begun = conv_id, sha256(), True
                held.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                                             ["conv_id", "repaired_sha256"])
        if begun:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([held.hexdigest()])], ["conv_id", "repaired_sha256"])

    return turns.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")
