"""Splitting keyed documents and flattening chunk files.

All documents here are made up for the tests; some are deliberately broken.
"""

import json

from pyspark.sql import functions as F


def docs(spark, bodies):
    return spark.createDataFrame([(i + 1, f"doc_{i + 1}.json", b) for i, b in enumerate(bodies)], "doc_id bigint, file_name string, body string")


DOC = (
    '{"A": {"link": "la", "restaurants": {"1": {"name": "N1", "rating": 4.5, "menu": {"c": {"i": {"price": "10"}}}},'
    ' "2": {"name": "N2", "name": "N2b", "menu": null}}},'
    ' "B": {"id": "Bee", "link": "lb", "restaurants": {}},'
    ' "A": {"link": "la2", "restaurants": {"3": {"cost": "\\u20b9 5", "extra": 1}}},'
    ' "C": "not an object",'
    ' "D": {"restaurants": null}}'
)


def chunk_files(spark, items):
    return spark.createDataFrame(items, "chunk_id bigint, file_name string, body string")


def test_only_valid_json_counts(spark):
    from dinerflow.functions.jsontext import json_status, parse_array

    texts = ['{"a": 1, "a": 2}', "{'a': 1}", '{"a": NaN}', '{"a": 1} more', '{"a": 1},{"b": 2}', "[1]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(json_status("t")).collect()] == ["ok", "invalid_json", "invalid_json", "invalid_json", "invalid_json", "not_object"]
    arrays = spark.createDataFrame([("[1, 2]",), ("[1] x",), ("[1],[2]",)], "t string")
    assert [r[0] for r in arrays.select(parse_array("t")).collect()] == [["1", "2"], None, None]
