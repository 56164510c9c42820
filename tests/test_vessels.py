"""Dwell times, position jumps and the vessel register, on hand-computed cases."""

import datetime as dt

from closequarters.operators.cleaning import track_points
from closequarters.plans.vessels import port_dwell, position_jumps, vessel_register
from tests.rows import overrides, raw_reports, report

MIDNIGHT = 14 * 3600  # seconds from the first report's base time to the next UTC day


def test_register_takes_the_commonest_values(spark):
    rows = [
        report(1, 0, name="@@BOAT @ ", length=50, ship_type=" Tug\t"), report(2, 1, name="BOAT", length=80, ship_type="Tug"),
        report(3, 2, name="ALPHA", length=0, ship_type="Cargo", lat=None), report(4, 3, name="ALPHA", length=None, ship_type=None, ts="?"),
        report(5, 4, name=" @", length=0, ship_type=" "), report(6, 5, name=None, length=0, ship_type="Cargo", sog=99.0),
        report(7, 6, mmsi="219000002", name=None, length=None, ship_type=None),
        report(8, 7, mmsi="219000003", name="C", length=10, ship_type="Cargo"), report(9, 8, mmsi="12", name="D"),
    ]
    got = vessel_register(raw_reports(spark, rows), overrides(spark, [(219000003, "Tug")])).orderBy("mmsi")
    assert got.columns == ["mmsi", "name", "names", "vessel_type", "length_m", "reports"]
    assert [tuple(r) for r in got.collect()] == [
        (219000001, "ALPHA", 2, "Cargo", 80.0, 6), (219000002, None, 0, "Unknown", None, 1), (219000003, "C", 1, "Tug", 10.0, 1),
    ]
