"""Stream jobs stopped and restarted between arriving files must end with the
same rows as the batch jobs over all files."""

import os
import time

from pyspark.sql import functions as F

from dinerflow.operators.merge import latest_per_key
from dinerflow.plans import review_jobs
from dinerflow.streaming import reviews as rv
from dinerflow.streaming.sources import record_stream


def land(df, folder, name, age):
    """Write ``df`` as one arriving file, ``age`` seconds old."""
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path)
    stamp = time.time() - age
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=str)


def test_landed_streams_resume(spark, data_dir, tmp_dir):
    landed = spark.read.parquet(f"{data_dir}/odd/review_landing.parquet")
    times = sorted(r[0] for r in landed.select("landed_at").distinct().collect())
    cuts = [times[0], times[len(times) // 3], times[2 * len(times) // 3], None]
    inbox, out = f"{tmp_dir}/inbox", f"{tmp_dir}/out"
    for i in range(3):
        part = landed.where(F.col("landed_at") >= cuts[i])
        if cuts[i + 1] is not None:
            part = part.where(F.col("landed_at") < cuts[i + 1])
        land(part, inbox, f"batch{i}", 1000 - i)
        for run, sink in [(rv.clean_stream, "clean"), (rv.first_arrival_stream, "first")]:
            run(record_stream(spark, inbox, landed.schema, max_files=1), f"{out}/{sink}", f"{out}/ck_{sink}")
        rv.upsert_stream(spark, record_stream(spark, inbox, landed.schema, max_files=1), f"{out}/upsert", f"{out}/ck_upsert")
        rv.daily_counts_stream(spark, record_stream(spark, inbox, landed.schema, max_files=1), f"{out}/counts", f"{out}/ck_counts")
    clean = review_jobs.clean_reviews(review_jobs.validate(landed)).select(*review_jobs.CLEAN_OUTPUT)
    assert rows(spark.read.parquet(f"{out}/clean"), review_jobs.CLEAN_OUTPUT) == rows(clean)
    first = latest_per_key(landed, "Id", ["landed_at"], earliest=True)
    assert rows(spark.read.parquet(f"{out}/first"), landed.columns) == rows(first)
    review_jobs.merge_landed(spark, landed, f"{tmp_dir}/batch_upsert")
    assert rows(rv.read_upsert_table(spark, f"{out}/upsert")) == rows(review_jobs.read_upserted(spark, f"{tmp_dir}/batch_upsert"))
    from dinerflow.functions.epoch import epoch_to_date

    expected = clean.groupBy(epoch_to_date("Time").alias("event_date")).agg(F.count(F.lit(1)).alias("reviews"), F.avg("Score").alias("avg_score"))
    got = {r.event_date: (r.reviews, round(r.avg_score, 9)) for r in rv.read_daily_counts(spark, f"{out}/counts").collect()}
    assert got == {r.event_date: (r.reviews, round(r.avg_score, 9)) for r in expected.collect()}
