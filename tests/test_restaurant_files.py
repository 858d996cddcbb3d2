"""Raw files to the warehouse, and listing history, against plain versions.

All files, names and crawls here are made up for the tests; some are deliberately broken.
"""

import datetime as dt
import json
import os
import random
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from dinerflow.sinks.files import overwrite_partitions

FIELDS = ["name", "rating", "rating_count", "cost", "address", "cuisine", "lic_no"]


def lay_out(folder, files):
    for doc_id, received, body in files:
        path = f"{folder}/doc_id={doc_id}/received_us={received}"
        os.makedirs(path)
        with open(f"{path}/crawl.json", "w", encoding="utf-8") as file:
            file.write(body)


def city(**restaurants):
    return {"link": "l", "restaurants": {k: {"name": v, "cost": "₹ 20"} for k, v in restaurants.items()}}


def plain_history(documents):
    crawls = {}
    for doc_id, received, body in sorted(documents, key=lambda d: d[0]):
        for name, value in body.items():
            if isinstance(value, dict) and isinstance(value.get("restaurants"), dict):
                crawls.setdefault(name, {})[received] = value["restaurants"]
    for name, by_time in crawls.items():
        times = sorted(by_time)
        for restaurant in {r for listed in by_time.values() for r in listed}:
            current = None
            for at, following in zip(times, [*times[1:], None]):
                values = by_time[at].get(restaurant)
                values = values and tuple(values.get(f) for f in FIELDS)
                if current and (values is None or values != current[0]):
                    yield (name, restaurant, *current[0], current[1], current[2])
                    current = None
                if values:
                    current = (values, current[1] if current else at, following)
            if current:
                yield (name, restaurant, *current[0], current[1], current[2])


def test_partitions_are_put_in_place_one_by_one_only_where_there_can_be_some_already(spark, tmp_path, monkeypatch):
    used, option = [], DataFrameWriter.option
    monkeypatch.setattr(DataFrameWriter, "option", lambda self, key, value: used.append(key) or option(self, key, value))
    folder = str(tmp_path / "flat")
    overwrite_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, name string"), folder, "doc_id")
    assert used == []
    overwrite_partitions(spark.createDataFrame([(2, "c"), (3, "d")], "doc_id long, name string"), folder, "doc_id")
    assert used == ["partitionOverwriteMode"]
    assert {tuple(r) for r in spark.read.parquet(folder).select("doc_id", "name").collect()} == {(1, "a"), (2, "c"), (3, "d")}
