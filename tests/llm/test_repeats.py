"""Removal of repeated passages against a plain version that looks at every string."""

import random

import numpy as np
import pytest

from dinerflow.llm import repeats
from dinerflow.llm.repeats import LENGTH, remove_repeats


def plain(texts):
    """``texts``: distinct documents in order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            string = data[i : i + LENGTH]
            if string in seen:
                covered[i : i + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        kept = bytes(b for b, c in zip(data, covered) if not c)
        spans = [i for i in range(len(data)) if covered[i] and not (i and covered[i - 1])]
        yield len(data), kept, sum(covered), len(spans)


def made_up(seed):
    """Texts made up for the test: passages copied whole, in part and with edits."""
    draw = random.Random(seed)

    def prose(n):
        return "".join(draw.choice("abcdeé  \n") for _ in range(n))

    passages = [prose(n) for n in (99, 100, 101, 130, 400, 1500)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 700, "word " * 400, "ab" * 300]
    for _ in range(60):
        parts = [prose(draw.randint(0, 60))]
        for _ in range(draw.randint(1, 4)):
            passage = draw.choice(passages)
            low = draw.choice([0, draw.randint(0, 60)])
            parts += [passage[low : len(passage) - draw.choice([0, draw.randint(0, 40)])], prose(draw.randint(0, 40))]
        text = list("".join(parts))
        for _ in range(draw.choice([0, 1, 5])):
            text[draw.randrange(len(text))] = "Z"
        texts.append("".join(text))
    return texts


@pytest.mark.parametrize("seed,batches", [(1, 1), (2, 5)])
def test_every_repeated_byte_goes(spark, monkeypatch, seed, batches):
    texts = made_up(seed)
    rows = [(i - 5, t, "clash", i) for i, t in enumerate(texts)]
    random.Random(seed).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, span int")
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), sum(s.end - s.start for s in r.removed), len(r.removed)) for r in remove_repeats(docs, batches).collect()}
    for i, expected in enumerate(plain(texts)):
        assert got[i - 5] == expected, (i, texts[i])


def test_repeated_ids_and_rows(spark):
    one, two = "x1 " * 10 + made_up(3)[20] * 3, "x2 " + made_up(3)[30] * 2
    docs = spark.createDataFrame([(7, two), (7, one), (7, one), (None, two), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in remove_repeats(docs).collect())
    (_, kept_two, _, _), (_, kept_one, _, _), (_, rest, _, _) = plain([two, one, two])
    sizes = {(0, 0, 0), (0, len(two.encode()), len(kept_two)), (7, len(one.encode()), len(kept_one)), (7, len(two.encode()), len(rest))}
    assert set(got) == sizes and len(got) == 5
    assert remove_repeats(docs.limit(0)).count() == 0


def test_long_texts_are_worked_on_in_blocks():
    data = np.random.default_rng(1).integers(0, 256, repeats.BLOCK + 500).astype(np.uint8)
    _, _, start, size = repeats.anchored(data)
    assert size.sum() == len(data) - LENGTH + 1 and (start[1:] == (start + size)[:-1]).all()
