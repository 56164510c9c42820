"""Jobs that read report files or write tables, on small input made up for the tests."""

import os

import pytest
from closequarters.operators.cleaning import clean_tracks
from closequarters.operators.pairing import proximity_pairs
from closequarters.plans import jobs
from tests.rows import overrides, raw_reports, report

NAMES = "MMSI,Latitude,Longitude,Navigational status,SOG,COG,Heading,Name,Length"


def write_tables(spark, folder, **tables):
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_rejected_reports_are_kept_whole_and_accepted_ones_cleaned(spark, scratch):
    rows = [report(1, 0), report(2, 5, ts="n/a"), report(3, 9, mmsi="12"), report(4, 9, lat=None), report(5, 9, lat=10.0), report(6, 9, sog=102.3)]
    write_tables(spark, scratch, position_reports=raw_reports(spark, rows), type_overrides=overrides(spark))
    output = os.path.join(scratch, "out")
    got = jobs.report_validation_job(spark, scratch, output)
    assert sorted((r.report_id, r.reason) for r in got.collect()) == [
        (1, "ok"), (2, "bad_time"), (3, "bad_mmsi"), (4, "bad_position"), (5, "outside_area"), (6, "bad_speed")
    ]
    quarantine = {r.report_id: r.raw for r in spark.read.parquet(os.path.join(output, "quarantine")).collect()}
    assert len(quarantine) == 5 and quarantine[2].ts == "n/a" and quarantine[3].destination == "NOWHERE"
    assert [r.report_id for r in spark.read.parquet(os.path.join(output, "tracks")).collect()] == [1]


def test_files_without_a_needed_column_are_listed(spark, scratch, caplog):
    lines = [("good.csv", 1, f"Timestamp,{NAMES},Ship type"), ("bad.csv", 1, "Timestamp,MMSI,Latitude"), ("bad.csv", 2, "a,b")]
    write_tables(spark, scratch, csv_lines=spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    output = os.path.join(scratch, "out")
    got = {r.file_name: (r.data_lines, r.short_lines) for r in jobs.file_header_variants_job(spark, scratch, output).collect()}
    assert got == {"good.csv": (0, 0), "bad.csv": (1, 1)}
    (listed,) = spark.read.parquet(output).collect()
    assert listed.file_name == "bad.csv" and "Longitude" in listed.missing and "MMSI" not in listed.missing
    assert "1 report files lack a needed column" in caplog.text


def test_split_files_give_the_rows_of_their_lines(spark, scratch):
    text = {
        "one.csv": [f"# Timestamp,{NAMES},Ship type", *(f"03/12/2021 10:00:{i % 60:02d},219000001,55.2,14.2,,{i % 30},90,90,A,50,Cargo" for i in range(3000))],
        "two.csv": [f"Timestamp,Vessel type,{NAMES}", "", *(f"03/12/2021 11:00:{i % 60:02d},Tug,219000002,55.2,14.2,,{i % 30},90,90,B,20" for i in range(2000))],
    }
    files = os.path.join(scratch, "files")
    os.mkdir(files)
    for name, lines in text.items():
        with open(os.path.join(files, name), "w") as file:
            file.write("\n".join(lines) + "\n")
    numbered = [(name, i, line) for name, lines in text.items() for i, line in enumerate(lines, 1)]
    write_tables(spark, scratch, csv_lines=spark.createDataFrame(numbered, "file_name string, line_no long, line string"), type_overrides=overrides(spark))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = jobs.read_report_folder(spark, files, overrides(spark))
        assert spark.read.text(files).rdd.getNumPartitions() > 5
        got = sorted(map(tuple, got.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 5000 and got == sorted(map(tuple, jobs.scan_report_files_job(spark, scratch).collect()))


def test_folder_without_files_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.read_report_folder(spark, scratch)
