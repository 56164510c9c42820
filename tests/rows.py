"""Builders of small raw-report tables for the tests. Every value is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

RAW_TEXT_COLUMNS = [
    "ts", "type_of_mobile", "mmsi", "latitude", "longitude", "nav_status", "rot", "sog", "cog", "heading", "imo",
    "callsign", "name", "ship_type", "cargo_type", "width", "length", "draught", "position_fixing", "destination",
    "data_source",
]
RAW_SCHEMA = StructType(
    [StructField("report_id", LongType(), False), StructField("received_at", TimestampType(), False)]
    + [StructField(c, StringType()) for c in RAW_TEXT_COLUMNS]
)
OVERRIDE_SCHEMA = StructType([StructField("mmsi", LongType(), False), StructField("vessel_type", StringType(), False)])

BASE = dt.datetime(2021, 12, 3, 10, 0, 0)


def when(seconds: int) -> str:
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%d/%m/%Y %H:%M:%S")


def report(report_id: int, seconds: int, mmsi="219000001", lat=55.2, lon=14.2, sog=10.0, cog=90.0, heading=90,
           name="TESTSHIP", ship_type="Cargo", length=100, received_delay: int = 1, ts=None) -> tuple:
    values = {
        "ts": when(seconds) if ts is None else ts, "type_of_mobile": "Class A", "mmsi": mmsi,
        "latitude": None if lat is None else f"{lat:.6f}", "longitude": None if lon is None else f"{lon:.6f}",
        "nav_status": "Under way using engine", "rot": None, "sog": None if sog is None else f"{sog:.1f}",
        "cog": None if cog is None else f"{cog:.1f}", "heading": None if heading is None else str(heading),
        "imo": "Unknown", "callsign": "XX0000", "name": name, "ship_type": ship_type, "cargo_type": None,
        "width": "10", "length": None if length is None else str(length), "draught": "5.0", "position_fixing": "GPS",
        "destination": "NOWHERE", "data_source": "AIS",
    }
    received = BASE + dt.timedelta(seconds=seconds + received_delay)
    return (report_id, received, *[values[c] for c in RAW_TEXT_COLUMNS])


def raw_reports(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def overrides(spark, rows=()):
    return spark.createDataFrame(list(rows), OVERRIDE_SCHEMA)
