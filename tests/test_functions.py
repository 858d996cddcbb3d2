"""Column functions on hand-made rows, including the awkward ones.

The listing texts, prices and licence numbers here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from dinerflow.functions.epoch import epoch_month, epoch_to_date, in_year_2012
from dinerflow.functions.text import (
    address_key,
    item_list,
    licence_key,
    lower_trim,
    name_key,
    strip_non_alnum,
    text_key,
    trim_spaces,
    word_count,
)


def one(spark, value, fn, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [(" \tx ", "\tx"), (" x ", " x"), (None, None), ("  ", "")])
def test_trim_removes_spaces_only(spark, raw, expected):
    assert one(spark, raw, trim_spaces) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [(" Café & Bar! ", "caf  bar"), ("   ", ""), ("!!!", ""), ("O'Brien's", "obriens")],
)
def test_name_cleaning_order(spark, raw, expected):
    assert one(spark, raw, lambda c: strip_non_alnum(F.coalesce(lower_trim(c), F.lit("unknown")))) == expected


def test_split_list_keeps_items_as_they_are(spark):
    rows = spark.createDataFrame([("a, b,",), ("",), (None,)], "c string").select(F.split("c", ",").alias("l")).collect()
    assert [r.l for r in rows] == [["a", " b", ""], [""], None]


def test_item_list_normalises(spark):
    assert one(spark, " Thai,thai ,  PIZZA\t,,", item_list) == ["thai", "pizza"]


def test_keys(spark):
    assert one(spark, "  Ünique   Café!!  Co ", name_key) == "nique caf co"
    assert one(spark, " 12,\tMain  Road\n", address_key) == "12, main road"
    assert one(spark, "Lic. No. 1234 5678", licence_key) == "12345678"
    assert one(spark, "LIC1234567", licence_key) is None
    assert one(spark, "  Hello World \n", text_key) == "hello world"


@pytest.mark.parametrize("raw,expected", [("a b\tc d", 4), ("<br /><br />x", 3), ("", 0), ("   ", 0)])
def test_word_count(spark, raw, expected):
    assert one(spark, raw, word_count) == expected


@pytest.mark.parametrize(
    "t,inside",
    [(1325375999, False), (1325376000, True), (1356998399, True), (1356998400, False), (None, None)],
)
def test_year_2012_bounds(spark, t, inside):
    assert one(spark, t, in_year_2012, "bigint") == inside


def test_epoch_dates_ignore_session_zone(spark):
    import datetime as dt

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert one(spark, 1331724600, epoch_to_date, "bigint") == dt.date(2012, 3, 14)
        assert one(spark, -1, epoch_to_date, "bigint") == dt.date(1969, 12, 31)
        assert one(spark, 1331724600, epoch_month, "bigint") == dt.date(2012, 3, 1)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
