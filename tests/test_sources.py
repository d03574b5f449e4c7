"""Landed lines and delimited folders, on rows built here."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pytest
from pyspark.sql import types as T

from featureline.sources import delimited, landed
from featureline.spec import MANIFEST_COLUMNS, PASSENGERS_SCHEMA

HEADER = "\t".join(MANIFEST_COLUMNS)
LOADED = datetime(2026, 2, 3, 4, 5, 6, 123456)


def _line(*fields: str) -> str:
    return "\t".join(fields)


# Passenger lines are made up for the test.
GOOD = _line("7", "1", "3", "Doe, Mr. Test", "male", "22.5", "0", "0", "A/5 001", "7.25", "", "S")
LINES = [
    ("f1", 1, "\ufeff" + HEADER + "\r"),
    ("f1", 2, GOOD + "\r"),
    ("f1", 3, "\r"),
    ("f1", 4, _line("8", "yes", "3", "Roe, Ms. Test", "female", "NA", "0", "0", "1", "7.0", "", "S")),
    ("f1", 5, _line("9", "0", "3", "Poe, Mr. Test", " male", "nan", "0", "0", "007", "492,1296", "", "S")),
    ("f1", 6, _line("10", "0", "3", "Short, Mr. Test", "male", "1", "0", "0", "1", "7.0", "")),
    ("f1", 7, GOOD + "\r"),
    ("f2", 1, HEADER),
    ("f2", 2, _line("11", "0", "1", "Lee, Mr. Test ", "male", "NaN", "0", "0", "002", "", "C1 C2", "s")),
    ("f2", 3, _line("12", "1", "1", "Kim, Ms. Test", "female", "null", "0", "0", "x", "8.5", "", "Q", "extra")),
    ("f2", 4, ""),
    ("f2", 5, HEADER),
]


@pytest.fixture()
def lines(spark):
    rows = [(f, LOADED, n, text) for f, n, text in LINES]
    return spark.createDataFrame(rows, "source_file string, loaded_at timestamp, line_no int, line string")


def test_parse_keeps_data_lines_only(lines):
    got = {(r.source_file, r.line_no): r for r in landed.parse_lines(lines).collect()}
    assert sorted(got) == [("f1", 2), ("f1", 7), ("f2", 2)]
    first = got[("f1", 2)]
    assert (first.PassengerId, first.Survived, first.Age, first.Cabin, first.Embarked) == (7, 1, 22.5, None, "S")
    lee = got[("f2", 2)]
    assert math.isnan(lee.Age) and lee.Fare is None and lee.Ticket == "002" and lee.Name == "Lee, Mr. Test "


def test_bad_lines_and_reasons(lines):
    got = {(r.source_file, r.line_no): r.reason for r in landed.bad_lines(lines).collect()}
    assert got == {("f1", 4): "bad_number", ("f1", 5): "bad_number", ("f1", 6): "field_count", ("f2", 3): "field_count"}
    raw = {r.line_no: r.line for r in landed.bad_lines(lines).where("source_file = 'f1'").collect()}
    assert raw[4] == LINES[3][2]


def test_file_summary(lines):
    got = {r.source_file: tuple(r)[2:] for r in landed.file_summary(lines).collect()}
    # lines, headers, blanks, data, bad, repeated
    assert got["f1"] == (7, 1, 1, 2, 3, 1)
    assert got["f2"] == (5, 2, 1, 1, 1, 0)


def test_inferred_types_widen_to_string(lines, scratch):
    got = {r.column: r.inferred_type for r in landed.infer_types(lines, f"{scratch}/fields").collect()}
    assert got["Pclass"] == "int" and got["PassengerId"] == "int"
    assert got["Survived"] == "string" and got["Age"] == "string" and got["Fare"] == "string"


def _tricky(spark):
    # Values made up for the test: quotes, separators, blanks, empty vs NULL, NaN, infinities, microseconds.
    rows = [
        (1, 0, 1, 'Quote, Mr. "Q"', "male", 1.5, 0, 0, "A,1", float("nan"), "", "S", "f", LOADED),
        (2, 1, 2, "Tab\tand\nnewline", " female ", None, 1, 2, "007", float("inf"), None, None, "f", LOADED),
        (3, None, 3, "Ünïcödé, Mrs. Ñ", "", -0.5, None, None, " lead", 0.0, "C1 C2", "q", "g", None),
        (4, 1, 1, "Back\\slash", "male", 26.0, 0, 0, '"', 1e-7, "x", "S", "g", LOADED),
    ]
    return spark.createDataFrame(rows, PASSENGERS_SCHEMA)


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_lossless_round_trip(spark, scratch):
    df = _tricky(spark).repartition(3)
    target = os.path.join(scratch, "stage.csv")
    delimited.write_csv(df, target)
    parts = [n for n in os.listdir(target) if n.endswith(".csv")]
    assert len(parts) >= 2
    for name in parts:
        with open(os.path.join(target, name), encoding="utf-8") as fh:
            assert fh.readline().startswith("PassengerId,Survived")
    back = delimited.read_csv(spark, target, PASSENGERS_SCHEMA)
    assert sorted(map(_norm, back.collect()), key=str) == sorted(map(_norm, df.collect()), key=str)
    with pytest.raises(Exception):
        delimited.write_csv(df, target)


def test_default_round_trip_is_lossy(spark, scratch):
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("name", T.StringType())])
    df = spark.createDataFrame([("007", "tail "), ("12", "")], schema)
    target = os.path.join(scratch, "default.csv")
    delimited.write_csv_default(df, target)
    back = delimited.scan_csv_default(spark, target)
    assert dict(back.dtypes)["code"] == "int"
    assert sorted(tuple(r) for r in back.collect()) == [(7, "tail"), (12, None)]


def test_scan_tsv_with_schema_and_with_inference(spark, scratch):
    path = os.path.join(scratch, "manifest.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + GOOD + "\n" + _line("8", "0", "1", "Roe, Ms. Test", "female", "", "1", "0", "007", "9.5", "B2", "C") + "\n")
    schema = T.StructType([T.StructField(c, PASSENGERS_SCHEMA[c].dataType) for c in MANIFEST_COLUMNS])
    typed = delimited.scan_tsv(spark, path, schema).collect()
    assert [(r.PassengerId, r.Age, r.Ticket) for r in typed] == [(7, 22.5, "A/5 001"), (8, None, "007")]
    inferred = dict(delimited.scan_tsv(spark, path).dtypes)
    assert inferred["PassengerId"] == "int" and inferred["Age"] == "double" and inferred["Ticket"] == "string"


def test_inference_agrees_with_the_csv_reader(spark, scratch):
    # Landed files made up for the test: a clean one and one with missing-value tokens and a stray header.
    files = {
        "a.tsv": [HEADER, GOOD, _line("8", "0", "1", "Roe, Ms. Test", "female", "", "1", "0", "007", "9.5", "B2", "C")],
        "b.tsv": [
            HEADER,
            _line("9", "1", "2", "Poe, Mr. Test", "male", "NA", "0", "0", "x", "10", "", "S"),
            HEADER,
            _line("3000000001", "0", "3", "Lee, Mr. Test", "male", "4", "0", "0", "y", "7", "", "Q"),
        ],
    }
    folder = os.path.join(scratch, "landed")
    os.makedirs(folder)
    rows = []
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        rows += [(name, LOADED, n + 1, text) for n, text in enumerate(lines)]
    reader_types = dict(spark.read.csv(folder, sep="\t", header=True, inferSchema=True).dtypes)
    table = spark.createDataFrame(rows, "source_file string, loaded_at timestamp, line_no int, line string")
    ours = {r.column: r.inferred_type for r in landed.infer_types(table, f"{scratch}/fields").collect()}
    assert ours == reader_types
