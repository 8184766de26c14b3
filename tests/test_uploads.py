"""Uploaded CSV lines parsed on Spark against a line-by-line Python parse of
the same rules.  The lines below are made up for the test: headers with a
byte-order mark, carriage returns, quoted fields, junk values and broken
lines."""

import csv
import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import types as T

from pyspark.sql import functions as F

from playfacts.sources.uploads import GAME_COLUMNS, HEADER, ingest_upload_lines, parse_upload_lines

GOOD_JOIN = "2026-03-02 12:38:35.123,2026-03-02,tournamentJoined,900000000001,2000,4167,5005,0,0,4,,,,,,"
LINES = [
    "﻿" + HEADER,
    GOOD_JOIN,
    GOOD_JOIN + "\r",
    HEADER + "\r",
    "   ",
    "",
    "2026-03-02T10:51:34Z,2026-03-02,purchase,1000000000709,532,,,,,,,,,,550,4.99",
    '2026-03-03T18:50:55Z,2026-03-03,"tournamentJoined",1000000000417,312,4175,5005000000654,50,50,16,,,,,,',
    '2026-03-03T18:50:55Z,2026-03-03,"tourna,ment ""x""",1, 312 ,,,,,,,,,,,',
    "2026-03-03T07:00:15Z,2026-03-03,tournamentFinished,null,954,4148,5005000000492,,,,140,1449,,,,",
    "2026-03-03T21:44:40Z,2026-03-03,tournamentFinished,1000000000708,171,4113,-,,,,79,419,,,,",
    "2026-03-03T22:13:43Z,2026-03-03,tournamentJoined,1000000000436,1974,4183,55,100,100,20,,,,1e3,,",
    "2026-03-08T22:25:25Z,2026-03-08,tournamentRewardClaimed,1,1174,12.5,5005,,,,,1762,0,180,180,",
    "2026-03-10T00:33:20Z,2026-03-10,tournamentJoined,1,546,4138,5005,100,100,6,,N/A,,,,",
    "2026-02-30 10:00:00,2026-02-30,adWatched,1,5,,,,,,,,,,,",
    "yesterday,2026-03-01,adWatched,1,5,,,,,,,,,,,",
    "1772400000,2026-03-01,adWatched,1,5,,,,,,,,,,,",
    "2026-03-01 10:00:00,2026-03-01,adWatched,1,5,,,,,,,,,,",
    "2026-03-01 10:00:00,2026-03-01,adWatched,1,5,,,,,,,,,,,,,x!y#",
    "2026-03-01 10:00:00,2026-03-01,adWatched,99999999999999999999,5,,,,,,,,,,,",
    "2026-03-01 10:00:00,2026-03-01,purchase,1,5,,,,,,,,,,100,4.999",
    "2026-03-01 10:00:00.1234567,2026-03-01,adWatched,1,5,,,,,,,,,,,",
    "2026-03-01 24:00:00,2026-03-01,adWatched,1,5,,,,,,,,,,,",
    "2026-03-01 10:00:00,2026-03-01,  ,  -7 ,5,,,,,,,,,,,",
]

LINE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
])


def python_parse(line):
    """The rules, one line at a time: None to skip, False if bad, else values."""
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if line.strip() == "" or line == HEADER:
        return None
    fields = next(csv.reader([line]))
    if len(fields) != 16:
        return False
    out = []
    for name, raw in zip(GAME_COLUMNS, fields):
        s = raw.strip(" ")
        if s == "":
            out.append(None)
            continue
        try:
            if name == "timestamp_utc":
                m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z?)", s)
                if not m or (("T" in s) != bool(m.group(4))) or ("T" in s and m.group(3)):
                    return False
                frac = (m.group(3) or ".0")[1:].ljust(6, "0")
                out.append(dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}.{frac}"))
            elif name == "date_utc":
                if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
                    return False
                out.append(dt.date.fromisoformat(s))
            elif name == "event_name":
                out.append(s)
            elif name == "price_usd":
                if not re.fullmatch(r"-?\d+(\.\d{1,2})?", s) or abs(Decimal(s)) >= Decimal("1e10"):
                    return False
                out.append(Decimal(s).quantize(Decimal("0.01")))
            else:
                if not re.fullmatch(r"-?\d+", s) or not -(2**63) <= int(s) < 2**63:
                    return False
                out.append(int(s))
        except ValueError:
            return False
    return tuple(out)


def test_parse_matches_line_by_line_rules(spark):
    rows = [(1, "f.csv", i + 1, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    got = {r.line_no: r for r in parse_upload_lines(lines).collect()}
    for line_no, line in enumerate(LINES, start=1):
        expected = python_parse(line)
        if expected is None:
            assert line_no not in got, line
            continue
        row = got[line_no]
        if expected is False:
            assert row.reason is not None, line
        else:
            assert row.reason is None, (line, row.reason)
            assert tuple(row[c] for c in GAME_COLUMNS) == expected, line


def test_quoted_fields_and_reasons(spark):
    rows = [(1, "f.csv", i + 1, line) for i, line in enumerate(LINES)]
    good, bad = ingest_upload_lines(spark.createDataFrame(rows, LINE_SCHEMA))
    names = {r.line_no: r.event_name for r in good.collect()}
    assert names[8] == "tournamentJoined"
    assert names[9] == 'tourna,ment "x"'
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons[10] == "bad_player_id"
    assert reasons[18] == "field_count" and reasons[19] == "field_count"
    assert reasons[15] == "bad_timestamp_utc"


def test_long_quoted_fields_split(spark):
    from playfacts.sources.uploads import split_fields

    # made up for the test
    fields = ["a," * 50_000, 'say "so" ' * 10_000 + ".", "x\u0085y", "plain"]
    line = ",".join('"' + f.replace('"', '""') + '"' for f in fields[:3]) + ",plain"
    row = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line")).alias("f")).first()
    assert row.f == fields
