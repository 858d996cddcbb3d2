"""Bursts in streams of landed reviews, against counts over all of them.

The reviews are made up for the test."""

from pyspark.sql import functions as F

from dinerflow.streaming.bursts import bursts_stream, read_bursts

DAY = 86_400


def reviews(spark, rows, score):
    schema = f"Id long, ProductId string, UserId string, ProfileName string, HelpfulnessNumerator int, HelpfulnessDenominator int, Score {score}, Time long, Summary string, Text string"
    return spark.createDataFrame([(i, p, "U", None, 1, 2, s, day * DAY + i, None, None) for i, p, s, day in rows], schema)


def test_a_burst_is_reported_once_and_can_be_taken_back(spark, tmp_dir):
    one = [(i, "A", 5.0, 3) for i in range(6)] + [(10, "A", 1.0, 4), (11, "B", 5.0, 3)]
    arrivals = [
        (one[:5] + one[6:], []),  # five on day 3, one on another day: a burst
        (one, [(20 + i, "A", "4", 5) for i in range(9)]),  # all again, and nine on day 5: day 3 is usual now
        ([], [(40, "A", "5 stars", 4), (41, None, "5", 4)]),  # nothing valid
    ]
    found = []
    for number, (first, second) in enumerate(arrivals):
        for name, rows, score in (("one", first, "double"), ("two", second, "string")):
            reviews(spark, rows, score).write.parquet(f"{tmp_dir}/{name}/{number}")
        streams = [spark.readStream.schema(reviews(spark, [], t).schema).option("recursiveFileLookup", True).parquet(f"{tmp_dir}/{n}") for n, t in (("one", "double"), ("two", "string"))]
        bursts_stream(spark, streams, f"{tmp_dir}/found", f"{tmp_dir}/checkpoint", factor=2)
        found.append({(r.ProductId, r.day.day, r.reviews, r.other_days, r.usual_reviews) for r in read_bursts(spark, f"{tmp_dir}/found").collect()})
    assert found == [{("A", 4, 5, 1, 1.0)}, {("A", 6, 9, 2, 3.5)}, {("A", 6, 9, 2, 3.5)}]
    reported = spark.read.parquet(f"{tmp_dir}/found/reported").select(F.dayofmonth("day")).collect()
    assert sorted(r[0] for r in reported) == [4, 6]
