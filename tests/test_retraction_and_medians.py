"""Taking landed files back, running medians of hours, and strict reads by each file's own header."""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import replace

import pytest

from shiftwise.__main__ import main
from shiftwise.sources import landed
from shiftwise.streaming import pipeline as pl

from .landing import CALLOUT_HEADER, STAFF_HEADER, land, staff_line
from .test_streaming import _lookups

T0 = dt.datetime(2024, 5, 1, 9, 0, 0)
# Made-up callout files; the second and third repeat lines of the first.
FILES = {
    "callouts/a.csv": ["0,2024-05-01 08:00:00,Day,ICU,2,Sick,VG,False", "1,2024-05-01 08:00:00,Day,ICU,3,Sick,VG,True"],
    "callouts/b.csv": ["0,2024-05-01 08:00:00,Day,ICU,2,Sick,VG,False", "1,2024-05-02 08:00:00,Night,ICU,4,PTO,VG,False"],
    "callouts/c.csv": ["0,2024-05-01 08:00:00,Day,ICU,3,Sick,VG,True"],
}


def _land(root: str, names, day: int = 0) -> None:
    for i, name in enumerate(names):
        land(root, name, [CALLOUT_HEADER, *FILES[name]], T0 + dt.timedelta(days=day, minutes=i))


def _tables(pipe: pl.Pipeline) -> dict[str, list[str]]:
    return {name: sorted(map(repr, table.collect())) for name in pl.TIERS if (table := pipe.read(name)) is not None}


def test_retracted_files_leave_no_trace(spark, tmp_dir):
    options, lookups = replace(pl.FIXED, callout_files_per_trigger=None), _lookups(spark)

    def pipeline(name: str) -> pl.Pipeline:
        return pl.Pipeline(spark, f"{tmp_dir}/{name}/landing", f"{tmp_dir}/{name}/state", options, lookups)

    def names(*files: str):
        return spark.createDataFrame([(f,) for f in files], "source_file string")

    clean, pipe = pipeline("clean"), pipeline("mixed")
    _land(clean.landing, ["callouts/a.csv"])
    _land(pipe.landing, ["callouts/a.csv", "callouts/b.csv"])
    clean.run_steps()
    pipe.run_steps()
    assert pipe.retract_callout_files(names("callouts/later.csv", "callouts/c.csv")) is pipe  # neither has landed
    after = pipe.retract_callout_files(names("callouts/b.csv", "callouts/b.csv"))
    assert _tables(after) == _tables(clean)
    report = {r.table_name: tuple(r)[1:] for r in pl.retraction_report(pipe, after).collect()}
    assert report["bronze_callouts"] == (4, 2, None, None) and report["staff_absences"] == (2, 1, 11, 5)
    assert after.retract_callout_files(names("callouts/b.csv")) is after

    # A file that lands later under a name once given is added, once, also after a restart.
    for p in (clean, after):
        _land(p.landing, ["callouts/c.csv"], day=1)
    clean.run_steps()
    again = pipeline("mixed")
    again.run_steps()
    again.run_steps()
    assert _tables(again) == _tables(clean)


def test_a_retraction_that_stopped_is_completed(spark, tmp_dir, monkeypatch):
    pipe = pl.Pipeline(spark, f"{tmp_dir}/landing", f"{tmp_dir}/state", replace(pl.FIXED, callout_files_per_trigger=None), _lookups(spark))
    _land(pipe.landing, ["callouts/a.csv", "callouts/b.csv"])
    pipe.run_steps()
    names = spark.createDataFrame([("callouts/b.csv",)], "source_file string")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(pl.Pipeline, "run_unfilled", stop)
        with pytest.raises(RuntimeError):
            pipe.retract_callout_files(names)
    assert pipe.read("bronze_callouts").count() == 4
    after = pipe.retract_callout_files(names)
    assert after.read("bronze_callouts").count() == 2 and after.read("unfilled_callouts").count() == 1


def test_files_are_judged_by_their_own_header(spark, tmp_dir):
    # Made-up files of one folder with different headers, quotes and line ends.
    long_note = '"' + "note, " * 3000 + '"'
    files = {"two": ["a,b", "1,2", '"x,y",2'], "three": ["a,b,c", '1,"say ""a,b""",3', f"1,{long_note},3"], "short": ["a,b,c", "1,2"],
             "inner": ["a,b", 'it"s,2'], "open": ["a,b", '1,"2,3'], "header": ["a,b"], "blank": ["a,b", "", "1,2", " "]}
    for number, (name, lines) in enumerate(files.items()):
        land(tmp_dir, f"mixed/{name}.csv", lines, T0 + dt.timedelta(hours=number), crlf=number % 2 == 1)
    got = {r.source_file[6:-4]: (r.accepted, r.data_rows) for r in landed.strict_file_report(spark, f"{tmp_dir}/mixed", tmp_dir).collect()}
    assert got == {"two": (True, 2), "three": (True, 2), "short": (False, None), "inner": (True, 1), "open": (True, 1),
                   "header": (True, 0), "blank": (True, 1)}
    for name in files:  # a strict read of the single file agrees
        try:
            rows = len(landed.read_strict(spark, f"{tmp_dir}/mixed/{name}.csv").collect())
        except Exception:
            rows = None
        assert rows == got[name][1], name


def test_retraction_and_medians_run_from_the_command_line(spark, tmp_dir, small, capsys):
    _land(f"{tmp_dir}/landing", ["callouts/a.csv", "callouts/b.csv"])
    land(f"{tmp_dir}/landing", "staff/r.csv", [STAFF_HEADER, staff_line(0, "1", 300)], T0)
    where = [f"--landing={tmp_dir}/landing", f"--state={tmp_dir}/state"]
    assert main(["incremental-refresh", *where, f"--tables={small}"]) == 0
    assert main(["retract", "callouts/b.csv", *where, f"--tables={small}"]) == 0
    assert "total_after" in capsys.readouterr().out
    assert main(["hours-medians", *where]) == 0
    assert "300.0" in capsys.readouterr().out


def test_steps_side_by_side_run_at_the_same_time_and_raise(spark):
    both = threading.Barrier(2, timeout=30)
    pl.side_by_side(spark, both.wait, both.wait)  # each waits for the other
    done = []
    with pytest.raises(ZeroDivisionError):
        pl.side_by_side(spark, lambda: 1 / 0, lambda: done.append(spark.range(3).count()))
    assert done == [3]
