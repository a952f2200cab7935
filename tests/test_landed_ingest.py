"""Ingesting landed CSV files: exactly once, malformed lines kept, schemas saved."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.utils import AnalysisException

from shiftwise.plans.lookups import load_lookup_files
from shiftwise.sources import landed
from shiftwise.streaming import ingest

from .landing import CALLOUT_HEADER, STAFF_HEADER, land, staff_line

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


@pytest.fixture()
def landing(tmp_dir):
    root = f"{tmp_dir}/landing"
    # Made-up callout files: quoted comma, doubled quote, CRLF, a short and a long line.
    land(root, "callouts/a.csv", [
        CALLOUT_HEADER,
        '0,2024-03-01 08:00:00,Day,ICU,2,"Sick - note, with comma",VG,True',
        '1,2024-03-01,Night,ICU ,x,"He said ""now""",SP ,false',
        "2,2024-03-01,Day,ICU",
        "3,2024-03-01,Day,ICU,1,Sick,VG,True,extra",
    ], T0)
    land(root, "callouts/b.csv", [CALLOUT_HEADER, "0,2024-03-02 09:00:00,Evening,PEDS,3,PTO,BCC,False"],
         T0 + dt.timedelta(minutes=5), crlf=True)
    return root


def test_ingest_adds_each_file_once_and_keeps_text(spark, landing, tmp_dir):
    state = f"{tmp_dir}/state"
    path = ingest.ingest_folder(spark, landing, "callouts", state, "bronze_callouts")
    ingest.ingest_folder(spark, landing, "callouts", state, "bronze_callouts")
    rows = {(r.source_file, r._c0): r for r in ingest.read_bronze(spark, path).collect()}
    assert len(rows) == 5
    note = rows[("callouts/a.csv", "0")]
    assert note.Reason == "Sick - note, with comma" and note.Filled == "True"
    quoted = rows[("callouts/a.csv", "1")]
    assert quoted.Reason == 'He said "now"' and quoted.Unit == "ICU " and quoted.Facility == "SP "
    short = rows[("callouts/a.csv", "2")]
    assert short.Number_Needed is None and short.Filled is None
    assert rows[("callouts/b.csv", "0")].Filled == "False"
    # A later file and a re-landed copy under a new name both add rows.
    land(landing, "callouts/c.csv", [CALLOUT_HEADER, "0,2024-03-03,Day,ONC,1,Sick,VG,True"], T0 + dt.timedelta(hours=1))
    land(landing, "callouts/b_again.csv", [CALLOUT_HEADER, "0,2024-03-02 09:00:00,Evening,PEDS,3,PTO,BCC,False"],
         T0 + dt.timedelta(hours=2))
    ingest.ingest_folder(spark, landing, "callouts", state, "bronze_callouts")
    assert ingest.read_bronze(spark, path).count() == 7


def test_a_file_with_an_old_modification_time_is_ingested_once(spark, landing, tmp_dir):
    state = f"{tmp_dir}/state"
    ingest.ingest_folder(spark, landing, "callouts", state, "bronze_callouts")
    land(landing, "callouts/copied.csv", [CALLOUT_HEADER, "0,2024-01-01,Day,ONC,1,Sick,VG,True"], T0 - dt.timedelta(days=60))
    for _ in range(2):
        path = ingest.ingest_folder(spark, landing, "callouts", state, "bronze_callouts")
        assert ingest.read_bronze(spark, path).where("source_file = 'callouts/copied.csv'").count() == 1


def test_rescued_lines_keep_raw_text(spark, landing, tmp_dir):
    path = ingest.ingest_folder(spark, landing, "callouts", f"{tmp_dir}/state", "bronze_callouts")
    rescued = {r._c0: r.raw_line for r in ingest.rescued_lines(ingest.read_bronze(spark, path), "callouts").collect()}
    assert rescued == {"2": "2,2024-03-01,Day,ICU", "3": "3,2024-03-01,Day,ICU,1,Sick,VG,True,extra"}


def test_saved_schema_is_reused_after_header_changes(spark, landing, tmp_dir):
    location = f"{tmp_dir}/state/schema"
    first = landed.saved_schema(spark, f"{landing}/callouts", location)
    assert first.names == ["_c0", "Date", "Shift", "Unit", "Number_Needed", "Reason", "Facility", "Filled"]
    land(landing, "callouts/0_early_name.csv", ["x,y", "1,2"], T0 + dt.timedelta(days=1))
    assert landed.saved_schema(spark, f"{landing}/callouts", location).names == first.names


def test_strict_read_fails_on_malformed_file(spark, landing):
    good = landed.read_strict(spark, f"{landing}/callouts/b.csv")
    assert good.count() == 1
    with pytest.raises(Exception):
        landed.read_strict(spark, f"{landing}/callouts/a.csv").collect()
    report = {r.source_file: (r.accepted, r.data_rows)
              for r in landed.strict_file_report(spark, f"{landing}/callouts", landing).collect()}
    assert report == {"callouts/a.csv": (False, None), "callouts/b.csv": (True, 1)}


def test_strict_view_exposes_accepted_file(spark, landing):
    view = landed.expose_strict_view(spark, f"{landing}/callouts/b.csv", "landed_b")
    assert spark.sql("SELECT Shift FROM landed_b").first()[0] == "Evening"
    assert view.columns[0] == "_c0"


def test_lookup_files_keep_quotes_apostrophes_and_repeats(spark, tmp_dir):
    root = f"{tmp_dir}/landing"
    # Made-up lookup files with CRLF line ends and no final newline.
    land(root, "lookups/facilities/f1.csv", ["Short,Long,Description",
                                             'VG,Valley General,"Valley General, the district\'s site"'], T0, crlf=True)
    land(root, "lookups/med_units/m1.csv", ["Short,Description", "ICU,Critical care", "TELE,Monitoring"], T0, crlf=True)
    land(root, "lookups/med_units/m2.csv", ["Short,Description", "TELE,Monitoring"], T0 + dt.timedelta(days=1), crlf=True)
    land(root, "lookups/nurse_positions/p1.csv", ["Short,Long,Description", "RN,Registered Nurse,Licensed"], T0, crlf=True)
    rows = load_lookup_files(spark, root, namespace="lookup_test").collect()
    by = {(r.lookup, r.Short): r for r in rows}
    assert by[("facilities", "VG")].Description == "Valley General, the district's site"
    assert by[("med_units", "ICU")].Long is None
    assert sum(1 for r in rows if r.Short == "TELE") == 2
    state = f"{tmp_dir}/state"
    path = ingest.ingest_folder(spark, root, "lookups/med_units", state, "lookup_med_units", None)
    got = ingest.lookup_rows(ingest.read_bronze(spark, path), "med_units").collect()
    assert sorted(r.source_file for r in got if r.Short == "TELE") == ["lookups/med_units/m1.csv", "lookups/med_units/m2.csv"]
    assert all(not r.Description.endswith("\r") for r in got)


def test_missing_folder_is_an_error(spark, tmp_dir):
    with pytest.raises((AnalysisException, FileNotFoundError)):
        landed.first_header_schema(spark, f"{tmp_dir}/nothing")


def test_landing_time_is_utc_wall_clock_in_any_session_zone(spark, landing, tmp_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        path = ingest.ingest_folder(spark, landing, "callouts", f"{tmp_dir}/state", "bronze_callouts")
        times = {r.source_file: r.landed_at for r in ingest.read_bronze(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert times["callouts/a.csv"] == T0
    assert times["callouts/b.csv"] == T0 + dt.timedelta(minutes=5)


def test_many_landed_files_arrive_in_one_batch(spark, tmp_dir):
    for i in range(5):
        land(f"{tmp_dir}/landing", f"staff/drop_{i}.csv", [STAFF_HEADER, staff_line(0, f"900-00-000{i}", 300)], dt.datetime(2024, 1, 1 + i))
    path = ingest.ingest_folder(spark, f"{tmp_dir}/landing", "staff", f"{tmp_dir}/state", "bronze_staff")
    assert ingest.read_bronze(spark, path).count() == 5
    assert [f for f in os.listdir(f"{tmp_dir}/state/checkpoints/bronze_staff/commits") if f.isdigit()] == ["0"]


def test_streams_list_their_files_in_few_tasks(spark, tmp_dir):
    name, seen = "spark.sql.sources.parallelPartitionDiscovery.parallelism", []
    spark.range(3).write.parquet(f"{tmp_dir}/rows")
    for number in range(2):
        rows = spark.readStream.schema("id bigint").parquet(f"{tmp_dir}/rows").writeStream
        ingest.run_to_end(spark, rows.foreachBatch(lambda batch, _: seen.append(spark.conf.get(name))).option(
            "checkpointLocation", f"{tmp_dir}/checkpoint-{number}"))
        assert spark.conf.get(name, None) == (None, "7")[number]
        spark.conf.set(name, "7")  # a value set by the user stays
    spark.conf.unset(name)
    assert seen == ["32", "7"]


def test_header_is_found_with_the_settings_for_many_files(spark, tmp_dir, monkeypatch):
    seen, saved_schema = [], ingest.saved_schema
    monkeypatch.setattr(ingest, "saved_schema", lambda *args: seen.append(
        [spark.conf.get(name, None) for name in ingest.MANY_FILES]) or saved_schema(*args))
    land(f"{tmp_dir}/landing", "staff/drop.csv", [STAFF_HEADER, staff_line(0, "900-00-0000", 300)], dt.datetime(2024, 1, 1))
    ingest.ingest_folder(spark, f"{tmp_dir}/landing", "staff", f"{tmp_dir}/state", "bronze_staff")
    assert seen == [list(ingest.MANY_FILES.values())]
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_small_files_read_whole_give_the_rows_of_the_csv_reader(spark, tmp_dir, monkeypatch):
    header = CALLOUT_HEADER.encode()
    # Made-up, partly corrupted content: line ends of all kinds, blank and torn lines, a byte order mark, no UTF-8.
    contents = [
        b"", header, b"\n \r\n" + header + b"\r\n0,2024-03-01,Day,ICU,2,Sick,VG,True\r\n\r\n1,,,,,,,\r\n",
        b"\xef\xbb\xbf" + header + b"\r0, a ,Day,\"IC\"\"U\",2,\"Sick, note\",VG,True\r\t\r1,x\r",
        header + b"\n0,\"open,Day,ICU,2,Sick,VG,True\n2,\xff\xfe,\"\",ICU,2,Sick,VG,True\n3,a\"b\",\"c\"d,ICU,2,Sick,VG,True,extra\n,\n\"\"",
        header + "\n0,\u00e9\u2028x,\u00a0,ICU,#,\\\\,VG\x0b,\x1c\n\x0c\n\u0085\n".encode(),
    ]
    os.makedirs(f"{tmp_dir}/landing/callouts")
    for number, content in enumerate(contents):
        with open(f"{tmp_dir}/landing/callouts/a {number}%20.csv", "wb") as file:
            file.write(content)
    schema = landed.header_to_schema(CALLOUT_HEADER.split(","))

    def ingested(name):
        rows = ingest.landed_stream(spark, f"{tmp_dir}/landing/callouts", schema, f"{tmp_dir}/landing")
        paths = ingest.StreamPaths.under(f"{tmp_dir}/state", name)
        ingest.run_available(rows, paths)
        return "binaryFile" in rows._jdf.queryExecution().toString(), sorted(ingest.read_bronze(spark, paths.output).collect(), key=repr)

    whole, found = ingested("whole")
    monkeypatch.setattr(ingest, "WHOLE_FILE_BYTES", 10)
    by_line, expected = ingested("by_line")
    assert (whole, by_line) == (True, False)
    assert len(found) > 8 and found == expected


def test_an_ingest_lists_landed_files_once_and_looks_at_them_without_tasks(spark, landing, tmp_dir, monkeypatch):
    name, lists, seen = "spark.sql.sources.parallelPartitionDiscovery.threshold", [], []
    run_available, list_files = ingest.run_available, landed.list_files
    for module in (ingest, landed):
        monkeypatch.setattr(module, "list_files", lambda *args: lists.append(args[1]) or list_files(*args))
    monkeypatch.setattr(ingest, "run_available", lambda *args: seen.append(spark.conf.get(name)) or run_available(*args))
    path = ingest.ingest_folder(spark, landing, "callouts", f"{tmp_dir}/state", "listed_once")
    assert lists == [f"{landing}/callouts"] and int(seen[0]) >= 10**6
    assert ingest.read_bronze(spark, path).count() > 0 and spark.conf.get(name, None) is None
