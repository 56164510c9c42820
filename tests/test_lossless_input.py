"""Input that is easily lost: long fields, odd white space, files without a header, areas far from the equator."""

import math

from pyspark.sql import functions as F

from closequarters.functions.parsing import parse_decimal, parse_id, parse_report_time
from closequarters.plans.areas import area_traffic
from closequarters.sources.report_files import scan_report_files, split_fields
from closequarters.operators.pairing import encounter_summary_by_day, verified_encounters
from closequarters.operators.cleaning import clean_tracks
from tests.rows import overrides


def fields(spark, line):
    return spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]


def test_long_and_unclosed_quoted_fields(spark):
    long = "x," * 20_000
    assert fields(spark, f'a,"{long}",b') == ["a", long, "b"]
    assert fields(spark, 'a,"b ""c"", d","open, to the end') == ["a", 'b "c", d', "open, to the end"]


def test_white_space_of_any_kind_is_ignored(spark):
    row = spark.createDataFrame([("\t12.5\r", " 219000001\t", "03/12/2021 10:00:00\r")], "a string, b string, c string")
    got = row.select(parse_decimal("a"), parse_id("b"), F.unix_seconds(parse_report_time("c"))).first()
    assert tuple(got) == (12.5, 219000001, 1638525600)


def test_lines_of_a_file_without_header_stay(spark):
    lines = spark.createDataFrame([("f.csv", 2, "1,2,3")], "file_name string, line_no long, line string")
    got = scan_report_files(lines, overrides(spark)).collect()
    assert [(r.file_name, r.line_no, r.mmsi, r.ts) for r in got] == [("f.csv", 2, None, None)]
