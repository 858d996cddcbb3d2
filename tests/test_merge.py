"""Merge-on-read keyed tables: compaction and replays keep the winners."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from dinerflow.operators.merge import latest_per_key, live_deltas, merge_into, read_keyed


def test_compaction_and_replay_keep_winners(spark, tmp_dir):
    rng = random.Random(7)
    # Made-up versions: key, version number and a payload.
    rows = [(f"k{rng.randrange(40)}", v, f"p{v}") for v in range(300)]
    table = f"{tmp_dir}/keyed"
    for i in range(0, 300, 25):
        part = spark.createDataFrame(rows[i:i + 25], "k string, v int, p string")
        merge_into(spark, table, part, "k", ["v"], name=f"b{i:04d}", compact_every=3)
    assert len(live_deltas(spark, table)) <= 4
    replay = spark.createDataFrame(rows[100:125], "k string, v int, p string")
    merge_into(spark, table, replay, "k", ["v"], name="b0100", compact_every=3)
    expected = latest_per_key(spark.createDataFrame(rows, "k string, v int, p string"), "k", ["v"])
    got = read_keyed(spark, table, "k", ["v"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_first_seen_table(spark, tmp_dir):
    table = f"{tmp_dir}/first"
    merge_into(spark, table, spark.createDataFrame([("a", 5), ("b", 2)], "k string, v int"), "k", ["v"], earliest=True)
    merge_into(spark, table, spark.createDataFrame([("a", 1), ("c", 9)], "k string, v int"), "k", ["v"], earliest=True)
    got = {r.k: r.v for r in read_keyed(spark, table, "k", ["v"], earliest=True).collect()}
    assert got == {"a": 1, "b": 2, "c": 9}


def _chunk(chunk_id, received, entries):
    return (chunk_id, f"chunk_{chunk_id}.json", received, json.dumps(entries))


def _freeze(v):
    return tuple(_freeze(x) for x in v) if isinstance(v, (list, tuple)) else v
