"""Loading a folder of report files more than once. All files are made up for the tests."""

import os
import shutil

import pytest

from closequarters.plans.jobs import read_report_folder
from closequarters.plans.report_folder import REQUIRED, load_log, load_report_folder, loaded_reports
from tests.rows import overrides

NAMES = "MMSI,Latitude,Longitude,Name,SOG,COG,Heading,Length,Navigational status"
SHIP = "219000001,55.2,14.2,A,7,90,90,50,Moored"


def put(folder, name, *lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write("".join(f"{line}\n" for line in lines))
    return path


def loaded(rows):
    return {r.file_name: (r.loaded, r.missing_columns, r.loaded_rows) for r in rows.collect()}


def test_each_load_takes_new_files_only(spark, scratch):
    files, output = os.path.join(scratch, "files"), os.path.join(scratch, "tables")
    load = lambda: loaded(load_report_folder(spark, files, output, overrides(spark, [(219000001, "Tug")])))
    put(files, "day 1.csv", f"# Timestamp,{NAMES},Ship type", f"03/12/2021 10:00:00,{SHIP},Cargo", "", f"?,{SHIP},Cargo")
    put(files, "header.csv", f"Timestamp,Vessel type,{NAMES}")
    put(files, "blank.csv", "", f"03/12/2021 10:00:00,{SHIP},Cargo")
    put(files, "empty.csv")
    bad = put(files, "bad.csv", "Ship type,Timestamp,MMSI,Longitude,Name,SOG,COG,Heading,Length", "Cargo,03/12/2021 10:00:00,219000001,14.2,A,7,90,90,50")
    everything = [*REQUIRED.values()]
    assert everything == ["Timestamp", "Latitude", "Longitude", "MMSI", "Name", "SOG", "Heading", "COG", "Length", "Navigational status", "Ship type"]
    assert load() == {
        "day 1.csv": (True, [], 2), "header.csv": (True, [], 0), "blank.csv": (False, everything, 0),
        "bad.csv": (False, ["Latitude", "Navigational status"], 0),
    }
    assert load() == {} and loaded_reports(spark, output).count() == 2

    # The same name in another folder, with its columns in another order; and a held-back file mended.
    put(files, "later/day 1.csv", f"Timestamp,Vessel type,{NAMES}", f"04/12/2021 10:00:00,Cargo,{SHIP}")
    put(files, "bad.csv", f"Timestamp,{NAMES},Ship type", f"05/12/2021 10:00:00,{SHIP},Cargo")
    os.utime(bad, (2_000_000_000, 2_000_000_000))
    # What a load left behind that was stopped before it wrote its log.
    first = os.path.join(output, "reports", "load=1")
    shutil.copytree(first, os.path.join(output, "reports", "load=2"))
    assert loaded_reports(spark, output).count() == 2
    assert load() == {"day 1.csv": (True, [], 1), "bad.csv": (True, [], 1)}
    got = loaded_reports(spark, output).orderBy("ts").collect()
    assert [(r.ts and r.ts.day, r.line_no, r.mmsi, r.vessel_type) for r in got] == [(d, n, 219000001, "Tug") for d, n in ((None, 4), (3, 2), (4, 2), (5, 2))]
    assert load() == {} and load_log(spark, output).count() == 6


def test_folder_without_files_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        load_report_folder(spark, scratch, os.path.join(scratch, "tables"))


def test_files_of_the_same_name_keep_their_own_headers(spark, scratch):
    put(scratch, "a/day.csv", f"# Timestamp,{NAMES},Ship type", f"03/12/2021 10:00:00,{SHIP},Cargo")
    put(scratch, "b/day.csv", f"Timestamp,Vessel type,{NAMES}", f"04/12/2021 10:00:00,Tug,{SHIP}")
    got = read_report_folder(spark, os.path.join(scratch, "*")).orderBy("ts").collect()
    assert [(r.ts.day, r.mmsi, r.vessel_type) for r in got] == [(3, 219000001, "Cargo"), (4, 219000001, "Tug")]
