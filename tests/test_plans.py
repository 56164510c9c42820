"""Plan shape of the end-to-end jobs: no all-pairs joins, no Python in the hot path, pruned scans."""

import contextlib
import io

import pytest

from closequarters.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "clean_tracks", "proximity_pairs", "close_contacts", "verified_encounters", "verified_encounters_tolerant",
    "closest_per_pair", "separation_profile", "reconstruct_encounters", "incident_report", "incident_report_all",
    "incident_report_by_area", "area_traffic", "scan_report_files",
])
def test_no_all_pairs_join_or_python(spark, smallest, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, smallest))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_proximity_join_is_an_equi_join_on_minute_and_cell(spark, smallest):
    plan = _plan(jobs.proximity_pairs_job(spark, smallest))
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
    assert "_kb" in plan and "_ky" in plan and "_kx" in plan


def test_pairs_of_reports_are_not_shuffled(spark, smallest):
    """However crowded the sea is: after the one join that forms pairs, nothing is exchanged."""
    for job in (jobs.proximity_pairs_job, jobs.close_contacts_job):
        tree = _plan(job(spark, smallest)).split("\n\n")[0]
        assert len([line for line in tree.splitlines() if "Join" in line]) == 1
        assert "Exchange" not in tree[:tree.index("Join")]


def test_copies_of_messages_are_sorted_after_the_shuffle_only(spark, smallest):
    tree = _plan(jobs.unique_reports_job(spark, smallest)).split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert "Sort" not in tree[tree.index("Exchange"):]


def test_scan_reads_only_needed_columns(spark, smallest):
    plan = _plan(jobs.area_traffic_job(spark, smallest))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<report_id") or
             (line.startswith("ReadSchema:") and "mmsi" in line and "latitude" in line)]
    assert scans
    for line in scans:
        assert "destination" not in line and "callsign" not in line and "imo" not in line
