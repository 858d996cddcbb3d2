"""Token alignment against a plain version over whole texts."""

import base64
import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dinerflow.llm.token_alignment import align_tokens
from dinerflow.llm.tokens import tokenizer_file

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Texts made up for the test.
TEXTS = [
    "The unbelievable giraffe's neck, 12345!", "Été à la plage: déjà-vu naïve façade", "日本語のテキスト と emoji 👩‍👩‍👧 ok", "two  spaces\nand\tlines \n\n end ",
    " leading", "trailing ", "a <|endoftext|> b <s> </s> <0x41>", "under▁score", "", None, "x" * 3000, "word " * 2000, " ", "  ", "\x00 \x1c x \x85 y　z", "é ¨", "The unbelievable giraffe's neck, 12345!",
]


def plain(texts):
    a, b = Tokenizer.from_file(tokenizer_file(A_FILE)), SentencePieceProcessor(model_file=tokenizer_file(B_FILE))
    a.encode_special_tokens = True
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        a_bytes = {int(i): base64.b64decode(t) for t, i in map(bytes.split, file)}

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    documents = []
    for text in texts:
        ids, pieces = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        same = b"".join(a_bytes[i] for i in ids) == b"".join(map(b_bytes, pieces)) == (" " + (text or "")).encode()
        if not text or not same:
            documents.append(([], [], [], []))
            continue
        spans = []
        for own, size in ((ids, lambda i: len(a_bytes[i])), (pieces, lambda i: len(b_bytes(i)))):
            at, found = 0, []
            for i in own:
                found.append((at, at + size(i), i))
                at += size(i)
            spans.append(found)
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [[[i for s, e, i in side if lo <= s and e <= hi] for side in spans] for lo, hi in zip([0, *cuts], cuts)]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e] if len(ids) < 500 else None
        if links is None:  # the same by walking along both lists
            links = [(i, j) for g in zip(groups) for i, j in walk(g[0], a_bytes, b_bytes)]
        documents.append((ids, pieces, groups, links))
    counts = Counter(link for d in documents for link in d[3])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    for ids, pieces, groups, links in documents:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (len(ids), len(pieces), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), text)


def walk(group, a_bytes, b_bytes):
    owner = [[i for i, token in enumerate(side) for _ in size(token)] for side, size in zip(group, (a_bytes.__getitem__, b_bytes))]
    return [(group[0][i], group[1][j]) for i, j in sorted(set(zip(*owner)))]


@pytest.mark.parametrize("frequent", [1 << 20, 40, 1])
def test_alignment_equals_the_plain_version(spark, frequent):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, tokenizer_file(A_FILE), tokenizer_file(B_FILE), frequent=frequent).collect()}
    for i, expected in enumerate(plain(TEXTS)):
        assert got[i] == expected, TEXTS[i]


def test_digest_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b"), (2, "")], "doc_id long, text string")
    files = tokenizer_file(A_FILE), tokenizer_file(B_FILE)
    whole = {r.doc_id: r.groups for r in align_tokens(docs, *files).collect()}
    short = {r.doc_id: r.groups for r in align_tokens(docs, *files, digest=True).collect()}
    assert short == {i: hashlib.sha256(g.encode()).hexdigest() if g else "" for i, g in whole.items()} and whole[2] == ""
    assert align_tokens(docs.limit(0), *files).count() == 0
