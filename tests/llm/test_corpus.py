"""The corpus operators on small made-up rows, against plain re-implementations."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinerflow.llm import decontamination, licences, near_duplicates, packing, pages, private_data, quality, syncmers, token_files, toxicity
from dinerflow.llm.tokens import byte_tokens, tokenizer_file, word_tokens
from dinerflow.llm.words import Memo

# All texts, names and numbers in this module are made up for the tests.
VOCABULARY = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("ra", "lin", "mo", "tes")]


def prose(seed, words=120):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def edited(text, every=60):
    return " ".join("Changed," if i % every == every // 2 else w for i, w in enumerate(text.split()))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i)) for i in range(1, 13)]
    rows += [(20, edited(prose(1))), (21, prose(2)), (22, None), (23, ""), (24, "word " * 3000), (25, "x" * 20000), (3, prose(3)), (None, prose(99))]
    return spark.createDataFrame([(i, t, "s", i, "k") for i, t in rows], "doc_id long, text string, bucket string, n long, score string").cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_urls(spark):
    urls = ["https://a.Org/x", "http://example.org/es/1", "http://m.example.org/en/12?q", "http://x.com/fr/1", "http://x.com/de/1", "http://notorg/x", "nothing", None, "http://b.org"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in pages.judge_urls(frame).collect()}
    assert got[0] == ("a.org", "/x", "org/", "allow") and got[1][2:] == ("example.org/es/", "block")
    assert got[2] == ("m.example.org", "/en/12", "example.org/en/1", "block")
    assert (got[3][2:], got[4][2:]) == (("com/fr/", "allow"), ("com/de/", "block"))
    assert got[5][2] is None and got[6][:3] == got[7][:3] == ("", "", None) and got[8][1:3] == ("", None)
    assert pages.judge_urls(frame.limit(0)).count() == 0


def test_bad_templates_are_rejected(spark):
    rows = [(i, f"http://h.net/{'ads' if i % 2 else 'news'}/{i}") for i in range(200)]
    frame = spark.createDataFrame(rows, "page_id long, url string")
    labels = frame.where("page_id < 100").select("url", (F.col("page_id") % 2).alias("bad"))
    got = pages.judge_urls(frame, rules=[("no.host/", "allow")], labels=labels).where("page_id >= 100").collect()
    assert all((r.verdict == "block") == bool(r.page_id % 2) for r in got)
    assert {r.template for r in got} == {"h.net/ads/*", "h.net/news/*"}


def test_pages_give_the_labels_themselves(spark):
    good, bad = "<script>var t='###';</script><p>Plain words of a page</p>", "<p>Plain%%% words### of*** a page</p>"
    rows = [(i, f"http://a.net/x/{'old' if i % 2 else 'new'}/{i}", bad if i % 2 else good) for i in range(100)]
    rows += [(i, f"http://www.big-casino.net/{i}", good) for i in range(100, 130)] + [(i, "http://b.net/1", None) for i in range(130, 135)] + [(i, f"http://c.net/{i}", good) for i in range(135, 200)]
    got = pages.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules=[("no.host/", "allow")]).collect()
    assert len(got) == len(rows)
    assert {r.page_id for r in got if r.verdict == "block"} == {*range(1, 100, 2), *range(100, 130)}
    assert {r.template for r in got if r.page_id < 100} == {"a.net/x/old/*", "a.net/x/new/*"}


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and private_data.passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), order, kind, m.end()))
    return [(k, s, e) for s, _, k, e in sorted(found)]


def test_base_spans_equal_the_patterns():
    r = random.Random(1)
    parts = ["a@b.co", "@", ".", "x", " ", "-", "+1 (469) 555-3334", "4111 1111 1111 1111", "10.0.0.255", "300.1.1.1", "0", "7", "é", "(", ")", "%", "1.2.3.4.5.6.7.8"]
    for _ in range(5000):
        text = "".join(r.choices(parts, k=r.randint(0, 12)))
        assert private_data.base_spans(text) == plain_spans(text), text
    assert private_data.base_spans("a" * 300_000 + "@" + "9" * 300_000) == []


def test_private_data_is_masked(spark, docs, empty):
    frame = spark.createDataFrame([(1, "mail jo@mail.org or +1 469 555 3334", 35), (2, None, None), (3, "clean", 5)], "doc_id long, text string, n_chars long")
    weights = private_data.fit_span_classifier(frame)
    got = {r.doc_id: (r.text, r.n_chars) for r in private_data.mask_private_data(frame, weights).collect()}
    assert got == {1: ("mail <EMAIL> or <PHONE>", 23), 2: (None, None), 3: ("clean", 5)}
    found = {r.doc_id: r for r in private_data.find_private_data(frame, weights).collect()}
    assert found[1].spans == "email:5:16,phone:20:35" and found[1].base_sha256 == hashlib.sha256(found[1].spans.encode()).hexdigest()
    assert private_data.mask_private_data(docs, weights).columns == docs.columns
    assert private_data.find_private_data(empty, private_data.fit_span_classifier(empty)).count() == 0


def test_secrets_are_found(spark):
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'{prose(i)} token = "{key(i)}" {prose(i + 50)}') for i in range(20)]
    rows += [(i, f"{prose(i)} see: some-quite-long-name-of-a-page {prose(i + 50)} total: 2024-01-01-2024-12-31") for i in range(20, 40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = private_data.find_private_data(frame, private_data.fit_span_classifier(frame)).collect()
    texts = dict(rows)
    for r in found:
        at = texts[r.doc_id].find(key(r.doc_id))
        assert r.spans == (f"secret:{at}:{at + 40}" if at >= 0 else "")
        assert r.base_sha256 == hashlib.sha256(b"").hexdigest()


def test_quality_keeps_the_good(spark, empty):
    rows = [(i, prose(i) if i % 4 else " ".join(w + "%%%" for w in prose(i).split())) for i in range(400)]
    frame = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, key string")
    kept = quality.drop_low_quality(frame, [i for i in range(200) if i % 4])
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == frame.columns and all(i % 4 for i in ids) and len(ids) >= 285
    assert quality.drop_low_quality(empty, []).count() == 0
    values = spark.createDataFrame([(float(v),) for v in [5, 1, 9, 9, 3]], "v double")
    assert [quality.kth_largest(values, k) for k in (1, 2, 3, 5, 9)] == [9, 9, 5, 1, 1]


def test_tokens_equal_the_library():
    from tokenizers import Tokenizer

    r = random.Random(2)
    texts = [prose(1), "", *("".join(r.choices("ab C'sé\n\t .,_²½1\x1c\xa0Σİ🙂", k=r.randint(1, 30))) for _ in range(2000))]
    texts += ["a <|endoftext|> b", "<|startoftext|>Word<|endoftext|><|endoftext|>\n", "a<|ENDOFTEXT|> <|endoftext| >", prose(2) + " <|endoftext|>" + prose(3)]
    for make, name in ((byte_tokens, "byte_bpe_50k.json"), (word_tokens, "word_bpe_49k.json")):
        expected = Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(make(tokenizer_file(name)).encode(t), "<u4").tolist() for t in texts] == [e.ids for e in expected]


def test_caches_of_earlier_operators_are_emptied():
    earlier, words, pieces = Memo(len), Memo(len), Memo(str.upper)
    assert earlier["early"] == 5
    for i in range(Memo.IDLE):
        assert (words[f"w{i}"], pieces[f"p{i}"]) == (len(str(i)) + 1, f"P{i}")
    assert not earlier and earlier["early"] == 5
    assert len(words) == len(pieces) == Memo.IDLE


def test_caches_keep_no_long_runs():
    cache, run = Memo(len), "=" * 10_000
    assert cache[run] == 10_000 and not cache


def test_packing(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    packed = packing.pack_documents(docs, path, length=256, keep_ids=True).cache()
    used = {}
    for r in packed.orderBy("sequence_id", "offset").collect():
        assert r.offset == used.get(r.sequence_id, 0) and r.ids_crc32 == zlib.crc32(r.ids)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 256 and len(used) <= sum(used.values()) / 256 + 2
    sequences = packing.training_sequences(packed).collect()
    assert {r.sequence_id: len(r.ids) // 4 for r in sequences} == used
    pieces = {(r.sequence_id, r.offset): (r.doc_id, bytes(r.ids)) for r in packed.collect()}
    for r in sequences:
        own = [pieces[r.sequence_id, at] for at in r.offsets]
        assert [d for d, _ in own] == r.doc_ids and b"".join(ids for _, ids in own) == bytes(r.ids)
    assert packing.pack_documents(empty, path).count() == 0
    assert packing.lower_bound(np.array([6, 6, 6, 4, 4]), 10) == 3 == packing.best_fit(np.array([6, 6, 6, 4, 4]), 10)[0].max() + 1


def test_pieces_that_fill_a_sequence_stay_as_they_are(spark):
    rows = [(1, 0, -1, 0, 2, b"aaaabbbb"), (2, 0, 7, 0, 1, b"cccc"), (3, 0, 7, 1, 1, b"dddd")]
    packed = spark.createDataFrame(rows, "doc_id long, piece int, sequence_id long, offset long, length long, ids binary")
    sequences = packing.training_sequences(packed, 2)
    assert {r.sequence_id: (r.doc_ids, r.offsets, bytes(r.ids)) for r in sequences.collect()} == {-1: ([1], [0], b"aaaabbbb"), 7: ([2, 3], [0, 1], b"ccccdddd")}
    assert packing.training_sequences(packed.where("sequence_id < 0"), 2).count() == 1


def test_packing_keeps_groups_bounded(spark, monkeypatch):
    sizes = random.Random(4)
    pieces = spark.createDataFrame([(i, sizes.randint(450, 650)) for i in range(4000)], "item long, length long")
    groups = []
    monkeypatch.setattr(packing, "materialize", lambda df, label: groups.append(df.cache()) or groups[-1])
    placed = packing.pack(pieces, per_partition=500).join(pieces, "item").collect()
    most = [max(r["count"] for r in g.groupBy((F.col("sequence_id") / (1 << 28)).cast("long")).count().collect()) for g in groups]
    assert max(most) < 650 and len(placed) == 4000
    used = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= packing.LENGTH and len(used) <= 1.01 * (packing.best_fit(np.array([r.length for r in placed]), packing.LENGTH)[0].max() + 1)


def test_token_files_round_trip(spark, docs, empty, tmp_dir):
    path = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, tmp_dir + "/t", path, 2)
    got = token_files.read_token_files(spark, tmp_dir + "/t").orderBy("start").collect()
    expected = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    start = 0
    for r, (doc_id, text) in zip(got, expected, strict=True):
        ids = word_tokens(path).encode(text) + b"\x02\0\0\0"
        assert (r.doc_id, r.start, bytes(r.ids)) == (doc_id, start, ids)
        start += len(ids) // 4
    assert token_files.read_document(spark, tmp_dir + "/t", 7).count() == 1
    token_files.write_token_files(empty, tmp_dir + "/e", path, 2)
    assert token_files.read_token_files(spark, tmp_dir + "/e").count() == 0


def test_toxicity_on_held_out_documents(spark, docs):
    rows = [(i, prose(i) + (" grumblor" * 3 if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = frame.where("doc_id < 300").select("doc_id", "toxic")
    model = toxicity.train(*toxicity.labelled_sample(frame, known))
    scored = toxicity.score_toxicity(frame, model).join(frame, "doc_id").where("doc_id >= 300").collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored]) > 0.95
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()


def test_near_duplicates(docs, empty):
    got = {}
    for r in near_duplicates.near_duplicate_classes(docs).collect():
        got.setdefault(r.doc_id, set()).add(r.class_id)
    assert got[20] == got[1] == {1} and got[21] == got[2] == {2} and got[22] == got[23] == {22}
    assert all(got[i] == {i} for i in range(1, 13)) and got[None] == {None}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, *range(1, 13), 22, 24, 25]
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_near_duplicates_among_texts_with_a_common_passage(spark):
    rng = np.random.default_rng(3)
    passage = [f"shared{i}" for i in range(120)]
    texts = [" ".join([*passage, *(f"own{n}" for n in rng.integers(0, 10**9, 40))]) for _ in range(150)]
    texts += [f"{t} one more" for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    idf = near_duplicates.inverse_document_frequency(docs)
    weighted = [near_duplicates.weighted_shingles(t, idf) for t in texts]
    alike = {(a, b) for a in range(len(texts)) for b in range(a) if near_duplicates.similarity(weighted[a], weighted[b]) >= near_duplicates.SIMILARITY}
    assert alike == {(150 + i, i) for i in range(20)}
    assert {(a, b) for a in classes for b in range(a) if classes[a] == classes[b]} == alike


def test_only_texts_of_different_components_are_compared():
    rng = np.random.default_rng(5)
    base = [rng.choice(1000, 60, replace=False) for _ in range(4)]
    texts = [np.unique(np.append(base[i % 4][: 60 - i // 4], 1000 + i)).astype(np.uint64) for i in range(24)]
    weighted = [(t, np.ones(len(t), np.float32)) for t in texts]
    alike = {(a, b) for b in range(24) for a in range(b) if near_duplicates.similarity(weighted[a], weighted[b]) >= 0.8}
    assert alike == {(a, b) for b in range(24) for a in range(b) if a % 4 == b % 4}
    assert list(near_duplicates.alike_across(weighted, np.zeros(24, int), 0.8)) == []
    found = list(near_duplicates.alike_across(weighted, np.arange(24), 0.8))
    assert set(found) <= alike and len(found) == 20
    assert list(near_duplicates.alike_across(weighted, np.arange(24) // 12, 0.8)) == [(0, 12)]


def test_near_duplicates_linked_through_a_member_of_a_large_group(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words, f"copy{i}"]) for i in range(100)]
    for i in range(20):
        shorter = [*words[:-6], f"short{i}"]
        texts += [" ".join(shorter), " ".join([*(f"own{i}n{n}" for n in range(15)), *shorter[15:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf = near_duplicates.inverse_document_frequency(docs)
    weighted = [near_duplicates.weighted_shingles(t, idf) for t in texts]
    for i in range(100, 140, 2):
        assert near_duplicates.similarity(weighted[i], weighted[i + 1]) >= near_duplicates.SIMILARITY
        others = weighted[:i] + weighted[i + 2 :]
        assert max(near_duplicates.similarity(weighted[i + 1], w) for w in others) < near_duplicates.SIMILARITY
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [i for i in range(140) if classes[i] != 0] == []


def test_tasks_that_compare_a_large_group_stay_small(spark, monkeypatch):
    passage = [f"shared{i}" for i in range(120)]
    texts = [" ".join([*passage, *(f"own{i}n{n}" for n in range(10))]) for i in range(1000)]
    sizes, link = [], near_duplicates._linked_in_groups

    def counted(members, *others):
        sizes.extend(r["count"] for r in members.groupBy("group").count().collect())
        return link(members, *others)

    monkeypatch.setattr(near_duplicates, "_linked_in_groups", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.class_id == r.doc_id for r in near_duplicates.near_duplicate_classes(docs).collect())
    assert near_duplicates.PART < max(sizes) < 2.5 * near_duplicates.PART


def test_benchmark_passages(spark, docs, empty):
    items = spark.createDataFrame([(1, " ".join(prose(5).upper().split()[20:60])), (2, prose(777, 40)), (3, None), (4, "")], "item_id long, text string")
    found = [(r.doc_id, r.item_id, r.start_word) for r in decontamination.find_passages(docs, items).collect()]
    assert found == [(5, 1, 20)]
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert decontamination.find_passages(empty, items).count() == 0 == decontamination.find_passages(docs, items.limit(0)).count()


def test_rows_without_an_id_are_documents_of_their_own(spark):
    leaked = prose(500, 40)
    rows = [(None, prose(1)), (None, f"{prose(2)} {leaked} {prose(3)}"), (None, prose(4)), (None, None), (7, prose(5)), (7, f"{leaked} {prose(6)}")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, leaked), (1, leaked), (None, leaked)], "item_id long, text string")
    kept = decontamination.drop_contaminated(frame, items).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3], rows[4]], key=str)
    assert decontamination.find_passages(frame, items).count() == 4


def test_cut_off_benchmark_passages_are_found(spark):
    # As many words are missing at the end as a similarity of 0.8 allows.
    items = [(i, prose(1000 + i, 60)) for i in range(400)]
    docs = [(i, f"{prose(i)} {' '.join(text.split()[:54])} {prose(5000 + i)}") for i, text in items]
    plain = lambda text: [tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): (r.similarity, r.start_word) for r in found.collect()}
    assert set(got) == {(i, i) for i, _ in items}
    for i, text in items:
        words = docs[i][1].split()
        start = got[i, i][1]
        ours, item = set(plain(" ".join(words[start : start + 60]))), set(plain(text))
        assert abs(got[i, i][0] - len(ours & item) / len(ours | item)) < 1e-9


def test_licences(spark, empty):
    notice = "Licensed under the APACHE License,\n Version 2.0."
    text = prose(1) + " " + notice + " " + prose(2)
    frame = spark.createDataFrame([(1, text), (2, prose(3)), (3, None)], "doc_id long, text string")
    (found,) = licences.scan_licences(frame).collect()
    assert (found.doc_id, found.licence, text[found.start : found.end]) == (1, "Apache-2.0", notice)
    assert licences.scan_licences(empty).count() == 0


def test_licences_are_told_apart():
    index = licences.LicenceIndex()
    named = {
        "Released under the MIT License.": ["MIT"],
        "Released under the BSD License.": [],
        "Licensed under CC BY-ND 4.0.": [],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": [],
        "This work is licensed under the GNU Lesser General Public License, version 3.": [],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under the Eclipse License, Version 2.0.": [],
    }
    assert {text: [f[0] for f in index.find(f"{prose(1)} {text} {prose(2)}")] for text in named} == named


def test_licences_with_as_many_changed_words_as_allowed():
    index, missed = licences.LicenceIndex(), []
    for name, template in licences.TEMPLATES:
        telling = [i for i, w in enumerate(re.sub(r"{(.*?)}", lambda m: " ".join("{" + w for w in m[1].split()), template).split()) if w.startswith("{")]
        words = re.sub("[{}]", "", template).split()
        most = len(words) // 5
        for first in range(len(words) // most):
            changed = range(first, len(words), len(words) // most)[:most]
            text = " ".join("changed" if i in changed else w for i, w in enumerate(words))
            found = [f[0] for f in index.find(f"{prose(1)} {text} {prose(2)}")]
            if found != ([] if set(changed) & set(telling) else [name]):
                missed.append((text, found))
    assert missed == []


def test_fingerprints(docs, empty):
    got = syncmers.fingerprint_documents(docs).collect()
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected = []
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        quarter = len(text) // 4
        expected.append((doc_id, len(text), hashlib.sha256((text[: len(text) - quarter] + following[:quarter]).encode()).hexdigest()))
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_chars, r.edited_sha256)) for r in got)
    by_id = {r.doc_id: r for r in got}
    assert by_id[2].fingerprint == by_id[21].fingerprint and by_id[22].fingerprint == ""
    assert all(by_id[i].near_edited > 0.4 > by_id[i].near_next for i in range(4, 12))
    assert syncmers.fingerprint_documents(empty).count() == 0


def test_fingerprints_of_short_texts(spark):
    text = " ".join(prose(8).split())[:101]
    rows = [(1, text[:99]), (2, text), (3, text[:15]), (4, text[:15]), (5, "abc"), (6, "abd")]
    got = {r.doc_id: r for r in syncmers.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].near_next > 0.8 and got[3].near_next == 1 and got[5].near_next == 0
    assert all(r.fingerprint for r in got.values())


def test_all_anchors_and_their_places(spark, docs):
    shared = prose(9)
    frame = spark.createDataFrame([(1, "Before. " + shared), (2, "Some other words " + shared + " end"), (3, "ab"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: dict(zip(r.positions, r.hashes)) for r in syncmers.document_anchors(frame).collect()}
    inside = lambda i, start: {at - start: h for at, h in got[i].items() if start <= at <= start + len(shared) - syncmers.K}
    assert inside(1, 8) == inside(2, 17) and len(inside(1, 8)) > 100
    assert list(got[3]) == [0] and got[4] == {}
    assert syncmers.document_anchors(docs).count() == docs.count()
