"""Worksheet cell normalisation, missing tokens, typing and CSV text parsing."""

import math
import re

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import cells as X
from ledgerspark.sources.csv_text import csv_grid, parse_csv_text

CELLS = [
    "007", "1,200", "1,200.50", "1e3", "12d", "PHP 50", "N/A", "", "1_000", " 42 ", "-0", "+5", "-007.50",
    "0.0001", "0.00001", "12345678.9", "1e16", "1.5e20", "123456789012345678901234567890", ".5", "5.",
    "-1.5E-7", "09", "2023.0", "abc", None, "1,2,3", "99999999999999999", "0.1", "\t7\n", "1.7976931348623157e308", "1e20", "-2E-9", "1e999",
]


def python_numericise(value):
    """What a spreadsheet reader does to one cell, written out plainly."""
    if value is None or "_" in value or value == "":
        return value
    bare = value.replace(",", "").strip()
    if re.fullmatch(r"[+-]?[0-9]+", bare):
        return str(int(bare))
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", bare):
        number = repr(float(bare))
        return value if "inf" in number else number if "." in number else number.replace("e", ".0e")
    return value


def test_normalize_matches_python(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(CELLS)], "i int, v string")
    out = X.normalize_numeric_columns(df, ["v"]).orderBy("i").collect()
    assert [r.v for r in out] == [python_numericise(v) for v in CELLS]


def test_normalize_keeps_other_columns_in_place(spark):
    df = spark.createDataFrame([(1, "007", "x", "1,5")], "k int, a string, b string, c string")
    out = X.normalize_numeric_columns(df, ["a", "c"])
    assert out.columns == ["k", "a", "b", "c"]
    assert tuple(out.first()) == (1, "7", "x", "15")


def test_whole_numbers_in_any_spelling(spark):
    texts = {
        "007": 7, "+5": 5, "-0": 0, "-12.000": -12, "5.": 5, "1e3": 1000, "12.0000000001": 12, "7\n": 7, "7.0\n": 7, "0" * 30 + "4": 4,
        "999999999999999999": 999999999999999999, "-1234567890123456789": -1234567890123456789, None: None,
    }
    df = spark.createDataFrame([(text,) for text in texts], "n string")
    assert [r.n for r in df.select(X.parse_whole_number("n", "n").alias("n")).collect()] == list(texts.values())
    for text in (" 7", "7 ", "7.5", "-.5", "9200000000000000000", "9300000000000000000", "", ".", "7\u2028"):
        with pytest.raises(Exception, match="column n"):
            spark.createDataFrame([(text,)], "n string").select(X.parse_whole_number("n", "n")).collect()


def test_csv_text_parsing():
    # Made-up snapshot text: quotes, a quoted line break, CRLF endings and a blank line.
    text = 'year,item,cost\r\n2023,"Flowers, ""red""",1.5\r\n2024,"two\nlines",\r\n\r\n2025, padded ,7\n'
    assert parse_csv_text(text) == [
        ["year", "item", "cost"],
        ["2023", 'Flowers, "red"', "1.5"],
        ["2024", "two\nlines", ""],
        ["2025", " padded ", "7"],
    ]
    assert parse_csv_text(None) is None


def test_inferred_types(spark):
    df = spark.createDataFrame(
        [("a", "True"), ("a", "false"), ("b", "1"), ("b", "-2"), ("c", "1"), ("c", "2.5"), ("d", "x"), ("d", "1"),
         ("e", None)],
        "k string, v string",
    )
    v = F.col("v")
    out = df.groupBy("k").agg(
        X.inferred_type(
            F.bool_and(F.when(v.isNotNull(), X.is_boolean_text(v))),
            F.bool_and(F.when(v.isNotNull(), X.is_integer_text(v))),
            F.bool_and(F.when(v.isNotNull(), X.is_number_text(v))),
        ).alias("t")
    )
    assert {r.k: r.t for r in out.collect()} == {"a": "BOOLEAN", "b": "BIGINT", "c": "DOUBLE", "d": "STRING", "e": "STRING"}


def test_largest_double_stays_finite(spark):
    df = spark.createDataFrame([("1.7976931348623157e308",)], "v string")
    out = X.normalize_numeric_columns(df, ["v"]).first().v
    assert math.isfinite(float(out))


def test_csv_texts_are_split_in_spark(spark):
    texts = ['a,b\r\n1,"x, ""y""\nz"\n\n', 'a\n"no end, \n', 'a,b\n"x"y"z,q"r\n,\n""\n', "", None]
    grids = spark.createDataFrame(list(enumerate(texts)), "i int, body string").select("i", csv_grid("body").alias("grid"))
    assert [r.grid for r in grids.orderBy("i").collect()] == [parse_csv_text(text) for text in texts]
    # A Python worker would hold the texts and grids of ten thousand rows at once.
    assert "Python" not in grids._jdf.queryExecution().executedPlan().toString()
