"""Searching reviews, and products with similar reviewers, on small made-up tables."""

import random
from collections import defaultdict

from dinerflow.plans.also_reviewed import meeting_sets, most_similar_sets
from dinerflow.plans.search_index import read_search_index, search, write_search_index


def test_search_finds_the_most_relevant_first(spark, tmp_dir):
    rows = [
        (1, "Tea", "Green tea<BR />and more TEA"), (2, None, "tea, once in a much longer text about coffee and cake"),
        (3, "", None), (4, "Café", "l'été 2012"), (5, "...", "!!"),
    ]
    write_search_index(spark.createDataFrame(rows, "Id long, Summary string, Text string"), f"{tmp_dir}/index")
    assert [r.Id for r in search(spark, f"{tmp_dir}/index", "TEA").collect()] == [1, 2]
    assert [r.Id for r in search(spark, f"{tmp_dir}/index", "été, coffee?").collect()] == [4, 2]
    assert search(spark, f"{tmp_dir}/index", "brand").count() == search(spark, f"{tmp_dir}/index", "...").count() == 0
    index = read_search_index(spark, f"{tmp_dir}/index")
    assert {(r.word, r.tf) for r in index.where("Id = 1").collect()} == {("tea", 3), ("green", 1), ("and", 1), ("more", 1)}
    assert {r.word for r in index.where("Id = 4").collect()} == {"café", "l", "été", "2012"}


def test_search_index_of_no_reviews(spark, tmp_dir):
    write_search_index(spark.createDataFrame([], "Id long, Summary string, Text string"), f"{tmp_dir}/index")
    assert search(spark, f"{tmp_dir}/index", "tea").count() == 0


def test_similar_sets_equal_all_pairs(spark):
    draw = random.Random(5)
    rows = [(f"p{draw.randrange(40)}", f"u{int(draw.expovariate(0.2))}") for _ in range(160)]
    rows += [(f"q{i}", "u0") for i in range(8)] + [("alone", "nobody"), (None, "u0"), ("p1", None)]
    sets = defaultdict(set)
    for owner, member in rows:
        if owner and member:
            sets[owner].add(member)
    for k in (1, 3, 10):
        expected = set()
        for a, own in sets.items():
            alike = {b: len(own & other) / len(own | other) for b, other in sets.items() if b != a and own & other}
            last = sorted(alike.values(), reverse=True)[:k][-1:]
            expected |= {(a, b, len(own & sets[b]), s) for b, s in alike.items() if s >= last[0]}
        found = most_similar_sets(spark.createDataFrame(rows, "o string, m string"), "o", "m", k).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_tasks_follow_from_the_pairs_and_a_member_of_many_sets_is_dealt_over_several(spark):
    rows = [(f"s{i:02}", "everywhere") for i in range(30)] + [("s01", "b"), ("s02", "b"), ("s03", "alone")]
    met, tasks = meeting_sets(spark.createDataFrame(rows, "set string, member string"), pairs_per_task=20)
    assert tasks >= 436 / 20
    pairs = [(f"s{i:02}", f"s{j:02}") for i in range(30) for j in range(i + 1, 30)]
    assert sorted(map(tuple, met.collect())) == sorted([*pairs, ("s01", "s02")])
