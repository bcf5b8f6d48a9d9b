"""The lenient CSV line scan agrees with Python's csv module on every line."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re

import pandas as pd
import pytest

from cabflow.operators.csv_lines import classify_lines
from cabflow.schemas import MONEY_COLUMNS, TEXT_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS
from cabflow.sources.trip_csv import read_lines

TRIP_HEADER = ",".join(TRIP_COLUMNS)

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def value_ok(column, text):
    v = text.strip()
    if v == "" or column in TEXT_COLUMNS:
        return True
    if column in TIME_COLUMNS:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]", v):
            return False
        try:
            dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False
    if column == "passenger_count":
        return bool(re.fullmatch(r"[+-]?[0-9]+", v)) and -2 ** 31 <= int(v) < 2 ** 31
    if not DECIMAL.fullmatch(v):
        return False
    if column in MONEY_COLUMNS:
        cents = decimal.Decimal(v).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
        return abs(cents) < decimal.Decimal("100000000")
    return True


def reference(lines: pd.DataFrame):
    out = []
    for r in lines.itertuples(index=False):
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or line.strip() == "":
            continue
        if line == TRIP_HEADER:
            out.append((r.file_name, r.line_no, "header", line))
            continue
        fields = next(csv.reader([line]))
        if len(fields) != 18:
            out.append((r.file_name, r.line_no, "field_count", line))
        elif not all(value_ok(c, v) for c, v in zip(TRIP_COLUMNS, fields)):
            out.append((r.file_name, r.line_no, "unparseable", line))
    return sorted(out)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quarantine_matches_csv_module(spark, request, which):
    path = f"{request.getfixturevalue(which)}/history_lines.parquet"
    got = classify_lines(spark.read.parquet(path)).where("status = 'quarantined'")
    got = sorted(tuple(r) for r in got.select("file_name", "line_no", "reason", "line").collect())
    assert got == reference(pd.read_parquet(path))


def test_made_up_lines(spark):
    # Made-up CSV lines for the test, including deliberately broken ones.
    good = "VTS,2013-01-01 10:00:00,2013-01-01 10:10:00,1,1.5,-73.98,40.75,1,N,-73.95,40.7,CRD,8,0.5,0.5,1,0,10"
    lines = [("a.csv", 1, "\ufeff" + TRIP_HEADER + "\r"), ("a.csv", 2, good + "\r"),
             ("a.csv", 3, "\r"), ("a.csv", 4, TRIP_HEADER), ("a.csv", 5, good.replace(",8,", ',"8",')),
             ("a.csv", 6, good.replace(",8,", ',"8,5",')), ("a.csv", 7, good + ",extra"),
             ("a.csv", 8, good.replace("VTS", '"V,S"')), ("b.csv", 1, TRIP_HEADER), ("b.csv", 2, "junk")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {(r.file_name, r.line_no): (r.status, r.reason) for r in classify_lines(df).collect()}
    assert got == {("a.csv", 2): ("ok", None), ("a.csv", 4): ("quarantined", "header"),
                   ("a.csv", 5): ("ok", None), ("a.csv", 6): ("quarantined", "unparseable"),
                   ("a.csv", 7): ("quarantined", "field_count"), ("a.csv", 8): ("ok", None),
                   ("b.csv", 2): ("quarantined", "field_count")}
    row = classify_lines(df).where("line_no = 8").first()
    assert row.vendor_id == "V,S" and str(row.fare_amount) == "8.00"


def test_stray_quotes_and_many_fields(spark):
    # Made-up CSV lines for the test: a quote inside a field, doubled quotes, and 30,000 quoted fields.
    good = "VTS,2013-01-01 10:00:00,2013-01-01 10:10:00,1,1.5,-73.98,40.75,1,N,-73.95,40.7,CRD,8,0.5,0.5,1,0,10"
    lines = [("a.csv", 2, good.replace("CRD", 'CR"D')), ("a.csv", 3, good.replace("VTS", '"V""S"')),
             ("a.csv", 4, ",".join(['"x"'] * 30_000))]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.reason, r.vendor_id, r.payment_type) for r in classify_lines(df).collect()}
    assert got == {2: (None, "VTS", 'CR"D'), 3: (None, 'V"S', "CRD"), 4: ("field_count", None, None)}


def test_lines_of_over_a_million_fields_are_quarantined(spark):
    # Made-up CSV lines for the test: only commas, quoted fields, and commas inside one quoted field.
    good = "VTS,2013-01-01 10:00:00,2013-01-01 10:10:00,1,1.5,-73.98,40.75,1,N,-73.95,40.7,CRD,8,0.5,0.5,1,0,10"
    long = "," * 1_000_000
    lines = [("a.csv", 2, "x" + long), ("a.csv", 3, ",".join(['"x"'] * 1_000_001)),
             ("a.csv", 4, good.replace("VTS", f'"V""{long}"')), ("a.csv", 5, good)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.reason, r.vendor_id) for r in classify_lines(df).collect()}
    assert got == {2: ("field_count", None), 3: ("field_count", None), 4: (None, 'V"' + long), 5: (None, "VTS")}


def test_ingest_counts_every_non_blank_line(spark, odd):
    from cabflow.plans.history import history_csv_ingest
    lines = pd.read_parquet(f"{odd}/history_lines.parquet")
    body = lines[(lines.line_no != 1) & (lines.line.str.rstrip("\r").str.strip() != "")]
    ingested = history_csv_ingest(spark, odd)
    counts = {r.status: r["count"] for r in ingested.groupBy("status").count().collect()}
    assert counts["ok"] + counts["quarantined"] == len(body)
    assert ingested.where("status = 'quarantined' AND vendor_id IS NOT NULL").count() == 0
    assert ingested.where("status = 'ok' AND reason IS NOT NULL").count() == 0


def test_header_is_each_files_own_first_line(spark):
    # Made-up files for the test: one with quoted column names, which it repeats.
    quoted = ",".join(f'"{c}"' for c in TRIP_COLUMNS)
    lines = [("a.csv", 1, quoted), ("a.csv", 2, quoted + "\r"), ("b.csv", 1, TRIP_HEADER), ("b.csv", 2, quoted), ("b.csv", 3, TRIP_HEADER)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {(r.file_name, r.line_no): r.reason for r in classify_lines(df).collect()}
    assert got == {("a.csv", 2): "header", ("b.csv", 2): "unparseable", ("b.csv", 3): "header"}


def write_files(folder, texts):
    for name, text in texts.items():
        with open(f"{folder}/{name}", "wb") as f:
            f.write(text)


def test_lines_of_files_are_numbered_across_blocks(spark, scratch):
    # Made-up files for the test: mixed line ends, no last line end, an empty file.
    texts = {"a.csv": b"".join(b"line %d%s" % (i, b"\r\n" if i % 3 else b"\n") for i in range(1, 3001)),
             "b.csv": b"one\n\nthree", "c.csv": b""}
    write_files(scratch, texts)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r.file_name, r.line_no): r.line for r in read_lines(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("a.csv", i): f"line {i}" + ("\r" if i % 3 else "") for i in range(1, 3001)}
    want |= {("b.csv", 1): "one", ("b.csv", 2): "", ("b.csv", 3): "three"}
    assert got == want


def test_predictions_from_files_equal_those_of_their_good_lines(spark, small, scratch):
    from cabflow.operators.trips import clean_trips
    from cabflow.plans.models import predict_from_csv_files
    lines = pd.read_parquet(f"{small}/history_lines.parquet").sort_values(["file_name", "line_no"])
    texts = {name: "\n".join(part.line).encode() for name, part in lines.groupby("file_name")}
    # An open quote, made up for the test, ends with its line.
    first = min(texts)
    texts[first] += b'\n"open,quote\n'
    write_files(scratch, texts)
    got = predict_from_csv_files(spark, scratch)
    ok = classify_lines(spark.read.parquet(f"{small}/history_lines.parquet")).where("status = 'ok'")
    clean = clean_trips(ok)
    columns = ["pick_up_hour", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    assert got.select(columns).exceptAll(clean.select(columns)).count() == 0
    assert clean.select(columns).exceptAll(got.select(columns)).count() == 0
    mean = got.agg({"prediction_mins": "avg"}).first()[0]
    assert got.count() > 0 and abs(mean - clean.agg({"time_delta": "avg"}).first()[0]) < 1e-4 * mean
