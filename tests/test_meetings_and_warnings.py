"""Repeated meetings, collision warnings and chart records, on hand-computed cases."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from closequarters.operators.cleaning import clean_tracks, downsample_tracks
from closequarters.operators.collision_course import collision_warnings
from closequarters.operators.pairing import closest_per_pair, encounter_meetings, verified_encounters
from closequarters.plans import jobs
from tests.rows import BASE, report

METRE_NORTH = 1 / 111132.0
METRE_EAST = METRE_NORTH / math.cos(math.radians(55.225))
KNOT = 1852 / 3600


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def ship(number, seconds=0, east=0.0, north=0.0, sog=10.0, cog=0.0):
    """A ship so many metres from a common place."""
    return report(number, seconds, mmsi=str(219000000 + number), lat=55.2 + north * METRE_NORTH, lon=14.2 + east * METRE_EAST, sog=sog, cog=cog)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_chart_records_hold_what_the_single_jobs_return(spark, data_root, scratch, tables):
    folder = os.path.join(data_root, tables)
    records = jobs.incident_chart_data_job(spark, folder, os.path.join(scratch, "charts"))
    assert records.schema.simpleString() == spark.read.parquet(os.path.join(scratch, "charts")).schema.simpleString()
    got = {r.encounter_id: r.asDict(recursive=True) for r in records.collect()}

    def expect(job, columns):
        rows = [r.asDict() for r in job(spark, folder).collect()]
        for row in rows:
            assert {c: got[row["encounter_id"]][c] for c in columns} == {c: row[c] for c in columns}
        assert {row["encounter_id"] for row in rows} == {*got}

    expect(jobs.vessel_labels_job, ["label_a", "label_b"])
    expect(jobs.closest_per_pair_job, ["sharp_turn"])
    expect(jobs.reconstruct_encounters_job, ["cpa_ts", "cpa_sep_m", "cpa_lat", "cpa_lon"])
    expect(jobs.track_extent_job, ["lat_min", "lat_max", "lon_min", "lon_max"])
    points = jobs.encounter_tracks_job(spark, folder).orderBy("ts", "report_id").collect()
    profile = jobs.separation_profile_job(spark, folder).withColumn("sep_m", F.round("sep_m", 2)).orderBy("ts").collect()
    for key, record in got.items():
        for side in "ab":
            assert record[f"track_{side}"] == [{"ts": p.ts, "lat": p.lat, "lon": p.lon} for p in points if (p.encounter_id, p.side) == (key, side)]
        assert record["profile"] == [{"ts": p.ts, "sep_m": p.sep_m} for p in profile if p.encounter_id == key]
        assert len(record["profile"]) in (0, 241)
