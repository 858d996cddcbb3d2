"""Landing areas with differing schemas, and runs that are stopped and started again.

All reviews here are made up for the tests; some files are deliberately damaged."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from dinerflow.plans import review_sync
from dinerflow.plans.ingest import CursorStore
from dinerflow.plans.landing_areas import transform_areas

DAY = 86_400
START = 1_330_000_000


def reviews(spark, rows, score="int", extra=""):
    schema = f"Id long, ProductId string, UserId string, ProfileName string, HelpfulnessNumerator int, HelpfulnessDenominator int, Score {score}, Time long, Summary string, Text string{extra}"
    return spark.createDataFrame([(i, "P", "U", None, 1, 2, s, t, " s ", None, *more) for i, s, t, *more in rows], schema)


def land(frame, area, date):
    frame.write.mode("overwrite").parquet(f"{area}/date={date}")


def damage(folder, at):
    """Overwrite bytes of the Parquet files of a folder."""
    for name in glob.glob(f"{folder}/*.parquet"):
        with open(name, "r+b") as file:
            file.seek(at, os.SEEK_END if at < 0 else os.SEEK_SET)
            file.write(b"\xff" * 8)
        os.path.exists(checksum := f"{os.path.dirname(name)}/.{os.path.basename(name)}.crc") and os.remove(checksum)


def test_folders_of_several_schemas(spark, tmp_dir):
    one, two, out = f"{tmp_dir}/one", f"{tmp_dir}/two", f"{tmp_dir}/clean"
    land(reviews(spark, [(1, 5.0, 1), (2, 0.5, 1), (3, None, 1)], "double"), one, "2012-03-01")
    texts = [" 4 ", "4.0", "+3.", "5 stars", ".5", "1e0", "NaN", "", "-4", "99999999999999999999"]
    land(reviews(spark, [(10 + i, t, 2, "shop") for i, t in enumerate(texts)], "string", ", Shop string"), two, "2012-03-01")
    land(reviews(spark, [(30, 1, 3)]).withColumnRenamed("ProfileName", "profileName"), two, "2012-03-02")
    land(reviews(spark, [(40, 2, 3)]), one, "2012-03-02")
    land(reviews(spark, [(50, 2, 3)]), one, "2012-03-03")
    land(reviews(spark, [(60, 3, 3)]), one, "2012-03-04")
    damage(f"{one}/date=2012-03-03", -8)
    got = transform_areas(spark, [one, two], out, f"{tmp_dir}/report")
    assert {(r.Id, r.Score, r.Shop, str(r.date)) for r in got.collect()} == {
        (1, 5, None, "2012-03-01"), (10, 4, "shop", "2012-03-01"), (11, 4, "shop", "2012-03-01"), (12, 3, "shop", "2012-03-01"), (40, 2, None, "2012-03-02"), (60, 3, None, "2012-03-04"),
    }
    assert "profileName" not in got.columns
    report = {(os.path.basename(r.area), str(r.date)): r for r in spark.read.parquet(f"{tmp_dir}/report").collect()}
    assert report["two", "2012-03-02"].missing_column == "ProfileName" and report["one", "2012-03-02"].status == "written"
    assert report["one", "2012-03-03"].error.startswith("unreadable") and report["two", "2012-03-01"].cast_columns == ["Score"]
    # A folder whose reviews are all dropped now empties its partition; damaged data behind a good footer fails its own folder.
    land(reviews(spark, [(60, 9, 3)]), one, "2012-03-04")
    land(reviews(spark, [(i, 2, i) for i in range(70, 2000)]), one, "2012-03-05")
    damage(f"{one}/date=2012-03-05", 40)
    again = transform_areas(spark, [one, two], out, f"{tmp_dir}/report")
    assert {r.Id for r in again.collect()} == {1, 10, 11, 12, 40}


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["overwrite_partitions", "write", "transform_folders", "log"])
def test_a_stopped_run_is_completed(spark, tmp_dir, monkeypatch, step):
    source = reviews(spark, [(i, i % 7, START + i * DAY // 3) for i in range(30)]).coalesce(1)
    cursors = spark.createDataFrame([("reviews", str(START + 2 * DAY), None)], "source string, value string, updated_at timestamp_ntz")
    expected = sorted(map(tuple, review_sync.sync_reviews(spark, source, f"{tmp_dir}/whole", cursors).collect()))
    assert len(expected) == sum(1 <= i % 7 <= 5 for i in range(6, 30))

    def stop(*args, **kwargs):
        raise Stopped

    area = f"{tmp_dir}/stopped"
    with monkeypatch.context() as patched:
        target = {"overwrite_partitions": "dinerflow.plans.ingest.overwrite_partitions", "write": "dinerflow.plans.ingest.CursorStore.write"}
        patched.setattr(target.get(step, "dinerflow.plans.review_sync.transform_folders" if step == "transform_folders" else "dinerflow.plans.review_sync.F.coalesce"), stop)
        with pytest.raises(Stopped):
            review_sync.sync_reviews(spark, source, area, cursors)
    assert sorted(map(tuple, review_sync.sync_reviews(spark, source, area, cursors).collect())) == expected
    cursor = CursorStore(spark, f"{area}/cursor").read().collect()
    files = sorted(glob.glob(f"{area}/clean/*/*.parquet"))
    assert sorted(map(tuple, review_sync.sync_reviews(spark, source, area).collect())) == expected
    assert sorted(glob.glob(f"{area}/clean/*/*.parquet")) == files and CursorStore(spark, f"{area}/cursor").read().collect() == cursor
    log = spark.read.parquet(f"{area}/log")
    assert log.agg(F.sum("rows_in"), F.sum("rows_out")).first()[:] == (24, len(expected)) and log.where("status != 'written'").isEmpty()
    later = source.unionByName(reviews(spark, [(99, 5, START + 20 * DAY)]))
    assert {r.Id for r in review_sync.sync_reviews(spark, later, area).collect()} == {r[0] for r in expected} | {99}
