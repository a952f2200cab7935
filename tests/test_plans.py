"""Physical plans: broadcast lookups, pushed filters, pruned reads, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from shiftwise.plans import reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_enrichment_broadcasts_lookups(spark, small):
    plan = plan_of(reports.callouts_enriched(spark, small))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_unfilled_filter_reaches_the_scan(spark, small):
    plan = plan_of(reports.unfilled_callouts(spark, small))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "Filled" in line]
    assert pushed and ("EqualTo(Filled,false)" in pushed[0] or "Not(EqualTo(Filled,true))" in pushed[0])
    assert "IsNotNull(Facility)" in pushed[0] and "IsNotNull(Unit)" in pushed[0]


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_of(reports.demand_by_reason(spark, small))
    callout_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "Reason" in line][0]
    assert "landed_at" not in callout_scan and "source_file" not in callout_scan


def test_weights_use_scalar_subqueries_not_joins(spark, small):
    plan = plan_of(reports.staff_weights_mean(spark, small))
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_python_evaluation_in_reports(spark, small):
    for name in ("staff_absences_daily", "callback_candidates", "unfilled_slot_coverage", "staff_change_feed"):
        plan = plan_of(getattr(reports, name)(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_callback_candidates_limit_groups_before_the_shuffle(spark, small):
    plan = plan_of(reports.callback_candidates(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_the_line_archive_is_cut_to_repeated_files_before_lines_are_compared(spark, small):
    plan = plan_of(reports.relanded_file_report(spark, small))
    assert "BroadcastHashJoin LeftSemi" in plan
    assert plan.count("Scan parquet") >= 2
