"""Cursor-driven ingest, database copy and text models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from dinerflow.plans import ingest
from dinerflow.plans.ingest import CursorStore, catch_up, ingest_one_window

SOURCE = "Id bigint, ProductId string, UserId string, ProfileName string, HelpfulnessNumerator int, HelpfulnessDenominator int, Score int, Time bigint, Summary string, Text string"
NOON = 1331726400  # 2012-03-14 12:00 UTC


def reviews(spark, times):
    return spark.createDataFrame([(i, "P", "U", "n", 0, 0, 5, t, "s", "t") for i, t in enumerate(times)], SOURCE)


def cursors(spark, value):
    return spark.createDataFrame([("reviews", value, dt.datetime(2024, 1, 1))], "source string, value string, updated_at timestamp_ntz")


@pytest.mark.parametrize("stored", [None, "", "abc", " 12 x"])
def test_unusable_cursor_falls_back_to_earliest_2012_review(spark, stored):
    src = reviews(spark, [1300000000, 1330000000, 1340000000, None])
    row = ingest.resolve_cursors(cursors(spark, stored), src).first()
    assert (row.valid, row.start) == (False, 1330000000)


def test_padded_cursor_is_valid(spark):
    row = ingest.resolve_cursors(cursors(spark, " 1325419200\n"), reviews(spark, [1330000000])).first()
    assert (row.valid, row.start) == (True, 1325419200)


def test_window_starting_at_noon_lands_under_start_date(spark, tmp_dir):
    src = reviews(spark, [NOON, NOON + 18 * 3600, NOON + 86400])
    store = CursorStore(spark, f"{tmp_dir}/cursor")
    store.seed(cursors(spark, str(NOON)))
    landed, start = ingest_one_window(spark, src, store, f"{tmp_dir}/landing")
    out = spark.read.parquet(f"{tmp_dir}/landing").collect()
    assert landed and start == NOON
    assert sorted(r.Id for r in out) == [0, 1] and {str(r.date) for r in out} == {"2012-03-14"}
    assert store.read().where("source = 'reviews'").first().value == str(NOON + 86400)


def test_catch_up_skips_empty_days_and_matches_daily_runs(spark, tmp_dir):
    src = reviews(spark, [NOON + 10, NOON + 2 * 86400 + 5, NOON + 5 * 86400 + 1, 1356998400])
    daily_store = CursorStore(spark, f"{tmp_dir}/c1")
    daily_store.seed(cursors(spark, str(NOON)))
    runs = 0
    while runs < 10:
        runs += 1
        landed, start = ingest_one_window(spark, src, daily_store, f"{tmp_dir}/daily")
        if not landed:
            # An empty window stalls the one-window ingest; step over it by hand.
            nxt = start + 86400
            if nxt >= 1356998400 or src.where(F.col("Time") >= nxt).where(F.col("Time") < 1356998400).isEmpty():
                break
            daily_store.write("reviews", nxt)
    once = CursorStore(spark, f"{tmp_dir}/c2")
    once.seed(cursors(spark, str(NOON)))
    assert catch_up(spark, src, once, f"{tmp_dir}/once") == NOON + 6 * 86400
    a = sorted(map(tuple, spark.read.parquet(f"{tmp_dir}/daily").collect()))
    b = sorted(map(tuple, spark.read.parquet(f"{tmp_dir}/once").collect()))
    assert a == b and len(a) == 3
    assert catch_up(spark, src, once, f"{tmp_dir}/once") is None


def test_backfill_windows_align_to_the_cursor(spark, tmp_dir):
    # Cursor at 2012-03-01 12:00 UTC; windows below it end on a noon.
    cursor = 1330603200
    feb29 = 1330473600
    times = {
        1: feb29 + 13 * 3600,  # late: never landed
        2: feb29 + 12 * 3600 + 1800,  # landed, same window as 1
        3: feb29 + 11 * 3600,  # landed, the window before: nothing to backfill
        4: 1325375000,  # 2011: outside the ingest's year
        5: cursor + 60,  # above the cursor: the ingest still reads it
        6: 1325376000 + 10,  # late, in the window that starts on 2011-12-31
    }
    source = spark.createDataFrame([(i, "P", "U", "n", 0, 0, 5, t, "s", "t") for i, t in times.items()], SOURCE)
    source.write.parquet(f"{tmp_dir}/review_source.parquet")
    cursors(spark, str(cursor)).write.parquet(f"{tmp_dir}/ingest_cursor.parquet")
    # Copies of one landed review and a null id, as repeated landings leave them.
    spark.createDataFrame([(2,), (2,), (3,), (None,)], "Id bigint").write.parquet(f"{tmp_dir}/review_landing.parquet")
    got = {tuple(r) for r in ingest.landing_backfill_windows(spark, tmp_dir).collect()}
    w = feb29 + 12 * 3600
    first = cursor - ((cursor - 1325376000) // 86400 + 1) * 86400
    assert got == {
        (w, w + 86400, dt.date(2012, 2, 29), 2, 1, 1),
        (first, first + 86400, dt.date(2011, 12, 31), 1, 0, 1),
    }
