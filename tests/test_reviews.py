"""Review contract, cleaning, per-date transform and keyed merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dinerflow.operators.reviews import ContractError, clean_reviews, validate
from dinerflow.plans import review_jobs, review_reports

CONTRACT_DDL = (
    "Id int, ProductId string, UserId string, ProfileName string, HelpfulnessNumerator int, "
    "HelpfulnessDenominator int, Score int, Summary string, Text string"
)


def test_example_rows(spark):
    # The review rows in this module are made up for the tests.
    rows = [
        (71, "PX-19", "reader-8", "Maren", 0, 2, 2, "   lid leaks", "Soup ran into my bag.  "),
        (72, "PX-20", "reader-9", "Tomas", 6, 6, 5, "keeps tea hot\u0020\u0020", "Still warm after a night outside."),
    ]
    out = {r.Id: r for r in clean_reviews(validate(spark.createDataFrame(rows, CONTRACT_DDL))).collect()}
    assert (out[71].score_normalized, out[71].Summary, out[71].Text) == (0.25, "lid leaks", "Soup ran into my bag.")
    assert (out[72].score_normalized, out[72].Summary) == (1.0, "keeps tea hot")


def test_cleaning_edge_cases(spark):
    rows = [(i, s, hn, summ) for i, (s, hn, summ) in enumerate(
        [(1, None, None), (2, -1, "  "), (3, 2, "x"), (4, 0, None), (5, 1, None), (None, 1, None), (0, 1, None), (6, 1, None)])]
    df = spark.createDataFrame(rows, "Id int, Score int, HelpfulnessNumerator int, Summary string").select(
        "Id", F.lit("P").alias("ProductId"), F.lit("U").alias("UserId"), F.lit(None).cast("string").alias("ProfileName"),
        "HelpfulnessNumerator", F.lit(None).cast("int").alias("HelpfulnessDenominator"), "Score", "Summary",
        F.lit(None).cast("string").alias("Text"))
    out = {r.Id: r for r in clean_reviews(validate(df)).collect()}
    assert sorted(out) == [0, 1, 2, 3, 4]
    assert [out[i].score_normalized for i in range(5)] == [0.0, 0.25, 0.5, 0.75, 1.0]
    assert (out[0].HelpfulnessNumerator, out[1].HelpfulnessNumerator) == (0, -1)
    assert (out[0].Summary, out[1].Summary, out[0].Text, out[0].ProfileName) == ("No summary provided", "", "No text provided", "Unknown")


def test_missing_column_is_named_in_contract_order(spark):
    df = spark.createDataFrame([(1, "P", "n", 1, 1, "s", "t")], "Id int, ProductId string, ProfileName string, HelpfulnessNumerator int, HelpfulnessDenominator int, Summary string, Text string")
    with pytest.raises(ContractError, match="UserId"):
        validate(df)


def test_casts_truncate_and_null(spark):
    df = spark.createDataFrame([("4",), ("x",), ("4.7",)], "Score string").select(
        F.lit(1).cast("bigint").alias("Id"), *[F.lit("a").alias(c) for c in ["ProductId", "UserId", "ProfileName"]],
        F.lit(4.7).alias("HelpfulnessNumerator"), F.lit(3e10).alias("HelpfulnessDenominator"), "Score",
        F.lit("s").alias("Summary"), F.lit("t").alias("Text"))
    rows = validate(df).collect()
    assert [r.Score for r in rows] == [4, None, 4]
    assert rows[0].HelpfulnessNumerator == 4 and rows[0].HelpfulnessDenominator is None


LANDED = "Id bigint, ProductId string, UserId string, ProfileName string, HelpfulnessNumerator double, HelpfulnessDenominator double, Score double, Time bigint, Summary string, Text string, landed_at timestamp_ntz"


def landed_rows(spark, scores):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, "P", "U", None, 1.0, 2.0, s, 1330000000, " s ", "t", t) for i, s in enumerate(scores)], LANDED)


def test_transform_isolates_bad_dates(spark, tmp_dir):
    landing, out = f"{tmp_dir}/landing", f"{tmp_dir}/clean"
    landed_rows(spark, [1.0, 5.0, 9.0]).write.parquet(f"{landing}/date=2012-03-01")
    landed_rows(spark, [2.0]).drop("Score").write.parquet(f"{landing}/date=2012-03-02")
    landed_rows(spark, [3.0]).withColumn("Score", F.col("Score").cast("int")).write.parquet(f"{landing}/date=2012-03-03")
    groups = review_jobs.scan_landing(spark, landing)
    assert len(groups) == 3
    landed = spark.read.parquet(f"{landing}/date=2012-03-01").withColumn("date", F.lit("2012-03-01").cast("date"))
    status = {str(r.date): r for r in review_jobs.partition_status(spark, landed, groups, out).collect()}
    assert status["2012-03-01"].status == "written" and status["2012-03-01"].rows_out == 2
    written = spark.read.parquet(out)
    assert sorted(str(r[0]) for r in written.select("date").distinct().collect()) == ["2012-03-01", "2012-03-03"]
    failures = dict(review_jobs.transform_groups(spark, groups, out))
    assert failures == {"2012-03-02": "the reviews have no column 'Score'"}
    assert spark.read.parquet(out).count() == 3


def test_emptied_date_is_replaced(spark, tmp_dir):
    landing, out = f"{tmp_dir}/landing", f"{tmp_dir}/clean"
    landed_rows(spark, [4.0]).write.parquet(f"{landing}/date=2012-03-01")
    review_jobs.transform_groups(spark, review_jobs.scan_landing(spark, landing), out)
    assert spark.read.parquet(out).count() == 1
    landed_rows(spark, [0.0]).write.mode("overwrite").parquet(f"{landing}/date=2012-03-01")
    review_jobs.transform_groups(spark, review_jobs.scan_landing(spark, landing), out)
    assert spark.read.parquet(out).count() == 0


def test_upsert_in_steps_equals_all_at_once(spark, data_dir, tmp_dir):
    landed = spark.read.parquet(f"{data_dir}/odd/review_landing.parquet")
    times = sorted(r[0] for r in landed.select("landed_at").distinct().collect())
    cut1, cut2 = times[len(times) // 3], times[2 * len(times) // 3]
    steps = f"{tmp_dir}/steps"
    for part in [landed.where(F.col("landed_at") < cut1), landed.where((F.col("landed_at") >= cut1) & (F.col("landed_at") < cut2)),
                 landed.where(F.col("landed_at") >= cut2), landed.where(F.col("landed_at") < cut1)]:
        review_jobs.merge_landed(spark, part, steps)
    review_jobs.merge_landed(spark, landed, f"{tmp_dir}/once")
    a = sorted(map(tuple, review_jobs.read_upserted(spark, steps).collect()), key=str)
    b = sorted(map(tuple, review_jobs.read_upserted(spark, f"{tmp_dir}/once").collect()), key=str)
    assert a == b and len(a) > 0


def test_review_bursts_by_hand(spark, tmp_dir):
    day1, day2 = 1349654400, 1349740800  # 2012-10-08 and 2012-10-09 UTC
    rows = [
        # A: three reviews on day 1, one on day 2 (baseline 1): a burst.  A score of 0 does not count.
        ("A", 5, day1), ("A", 1, day1 + 60), ("A", 3, day1 + 120), ("A", 0, day1 + 180), ("A", 4, day2),
        # B: four reviews on its only day: a burst with no baseline.
        ("B", 5, day1), ("B", 5, day1), ("B", 5, day1), ("B", 5, day1),
        # C: three on day 1, two on day 2 (baseline 2): below three times the baseline.
        ("C", 2, day1), ("C", 2, day1), ("C", 2, day1), ("C", 4, day2), ("C", 4, day2),
        # D: too few; E: no time; a review without a product.
        ("D", 1, day1), ("D", 1, day1), ("E", 1, None), ("E", 1, None), ("E", 1, None), (None, 1, day1),
    ]
    df = spark.createDataFrame(
        [(i, p, "U", "n", 0, 0, sc, t, "s", "t") for i, (p, sc, t) in enumerate(rows)],
        "Id bigint, ProductId string, UserId string, ProfileName string, HelpfulnessNumerator int, "
        "HelpfulnessDenominator int, Score int, Time bigint, Summary string, Text string",
    )
    df.write.parquet(f"{tmp_dir}/review_source.parquet")
    got = {tuple(r) for r in review_reports.review_bursts(spark, tmp_dir).collect()}
    assert got == {
        ("A", dt.date(2012, 10, 8), 3, 1, 1.0, 3.0, 4.0),
        ("B", dt.date(2012, 10, 8), 4, 0, None, 5.0, None),
    }
