"""Connected components, sketches and near-duplicates against brute force."""

import itertools
import random


from dinerflow.operators.graph import connected_components
from dinerflow.operators.similarity import near_duplicate_pairs, token_set
from dinerflow.operators.sketches import approx_distinct, heavy_hitters


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(300)]
    # A long path, a hub with many leaves, random extra edges and isolated nodes.
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 60)]
    edges += [(nodes[100], nodes[i]) for i in range(101, 180)]
    edges += [(rng.choice(nodes[180:260]), rng.choice(nodes[180:260])) for _ in range(90)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()
    assert {r.node: r.component for r in got} == union_find(nodes, edges)


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    items = ["hot"] * 3000 + ["warm"] * 120 + [f"x{rng.randrange(4000)}" for _ in range(7000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(i,) for i in items], "p string").repartition(8)
    hits = {r.p: r.est_reviews for r in heavy_hitters(df, "p", 0.01).collect()}
    n = len(items)
    exact = {k: items.count(k) for k in set(items)}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(hits)
    assert all(exact[k] >= 0.009 * n for k in hits)
    assert all(abs(hits[k] - exact[k]) <= 0.001 * n for k in hits)


def test_heavy_hitters_among_more_items_than_are_tracked(spark):
    rows = spark.range(500_000).selectExpr("if(id % 4 = 0, 'hot', if(id % 9 = 1, 'warm', concat('x', id))) as p")
    (hit,) = heavy_hitters(rows, "p", 0.2).collect()
    assert hit.p == "hot" and abs(hit.est_reviews - 125_000) <= 500


def test_small_distinct_counts_are_exact(spark):
    rows = [(g, f"u{i % (g * 7 + 1)}") for g in range(1, 15) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, u string")
    got = {r.g: r.d for r in df.groupBy("g").agg(approx_distinct("u").alias("d")).collect()}
    assert got == {g: float(g * 7 + 1) for g in range(1, 15)}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.sample(vocab, 30)) for _ in range(40)]
    texts = []
    for b in base:
        texts.append(b)
        words = b.split()
        texts.append(" ".join(words[:-1] + ["zz" + words[-1]]))  # one word changed
        texts.append(b.upper() + "!!")                            # case and punctuation only
    texts += ["short text", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "Id bigint, Text string")
    got = {(r.id_a, r.id_b): r.jaccard for r in near_duplicate_pairs(df, "Id", "Text").collect()}
    sets = {r.Id: set(r.t) for r in df.select("Id", token_set("Text").alias("t")).collect() if r.t and len(set(r.t)) >= 5}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            truth[(a, b)] = j
    assert set(got) <= set(truth)
    assert len(set(got) & set(truth)) >= 0.95 * len(truth)
    assert all(abs(got[k] - truth[k]) < 1e-9 for k in got)
