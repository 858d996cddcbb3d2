"""Personal data: find and mask e-mail addresses, IP addresses, card and phone numbers,
and secrets such as access tokens.

Strict patterns give the base spans, which always count.  Looser patterns add
candidates such as ``name (at) host.org``, a phone number without its country code,
or a long run of letters and digits that is assigned to a name.  Four labelers vote on
every span: the strict pattern (for secrets: whether it looks random), a gazetteer
(known top-level domains, calling codes, card issuers, forms of keys), words before it,
and its surroundings.  Expectation-maximisation over all vote patterns of the corpus
estimates how reliable each labeler is.  Its posteriors train a logistic span
classifier, which decides on the spans that only the looser patterns found.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.session import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AT = re.compile(r" ?(?:\(at\)|\[at\]) ?", re.I)
_SPELT_DOMAIN = re.compile(r"[a-z0-9-]+(?:(?: ?(?:\(dot\)|\[dot\]) ?|\.)[a-z0-9-]+)+", re.I)
_NATIONAL = re.compile(r"(?<![0-9+.-])(?<!\+[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_ASSIGNED = re.compile(r"""[=:] ?["']?([A-Za-z0-9+/_-]{16,}+)(?![.@:(])""")

#: Lengths of hexadecimal keys, and what keys of widely used services start with.
_HEX_LENGTHS = (32, 40, 48, 64, 96, 128)
_KEY_STARTS = ("akia", "ghp_", "gho_", "github_pat_", "glpat-", "sk_live_", "sk-", "xoxb-", "xoxp-", "aiza", "eyj")
#: Top-level domains, first digits of card numbers and calling codes in common use.
_DOMAINS = frozenset("com org net edu gov io info biz eu de fr es it nl uk us ca au ch at be pl se no dk fi pt br in jp cn ru".split())
_ISSUERS = ("34", "36", "37", "38", "4", "51", "52", "53", "54", "55", "60", "62", "65")
_CALLING = ("1", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "52", "55", "61", "7", "81", "82", "86", "91")
_CONTEXT = {
    "email": ("mail", "contact", "correo", "courriel"),
    "ip": ("ip", "server", "host", "address", "adresse"),
    "card": ("card", "visa", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "fax", "mobil"),
    "secret": ("token", "secret", "passw", "pwd", "key", "credential", "auth"),
}

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _run_before(text: str, at: int, least: int) -> int:
    """Where the run of address characters that ends at ``at`` starts."""
    start, step = at, 64
    while start > least:
        found = _LOCAL.search(text[max(least, start - step) : start])
        if not found:
            break
        start -= len(found[0])
        if len(found[0]) < step:
            break
    return start


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start, domain = _run_before(text, at, end), _DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """The spans that the strict patterns find, by start and then kind."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=_order)


def _order(span: Span) -> tuple:
    return span[1], KINDS.index(span[0]), span[2]


def loose_spans(text: str, base: list[Span]) -> list[Span]:
    """Further candidates, none of which overlaps a base span or another candidate."""
    found = []
    for m in _AT.finditer(text):
        start, domain = _run_before(text, m.start(), 0), _SPELT_DOMAIN.match(text, m.end())
        if start < m.start() and domain:
            found.append(("email", start, domain.end()))
    found += [("phone", *m.span()) for m in _NATIONAL.finditer(text)]
    found += [("secret", *m.span(1)) for m in _ASSIGNED.finditer(text)]
    if not found:
        return []
    kept, taken = [], sorted((s, e) for _, s, e in base)
    i, last = 0, 0
    for span in sorted(found, key=_order):
        while i < len(taken) and taken[i][1] <= span[1]:
            i += 1
        if span[1] >= last and (i == len(taken) or taken[i][0] >= span[2]):
            kept.append(span)
            last = span[2]
    return kept


def looks_random(value: str) -> bool:
    """Whether letters and digits alternate as often as in a random key.  Words, dates
    and numbers joined by dashes change between the two only a few times."""
    kinds = [c.isdigit() for c in value if c.isalnum()]
    return sum(a != b for a, b in zip(kinds, kinds[1:])) * 6 >= len(value)


def votes(text: str, span: Span, strict: bool) -> tuple[int, ...]:
    """What the labelers say of a span: 1 for, 0 against, 2 no opinion."""
    kind, start, end = span
    value, before = text[start:end].lower(), text[max(0, start - 24) : start].lower()
    digits = _digits(value)
    if kind == "secret":
        strict = looks_random(text[start:end])
        known = value.startswith(_KEY_STARTS) or (len(value) in _HEX_LENGTHS and not value.strip("0123456789abcdef"))
    elif kind == "email":
        known = re.split(r"[.)\] ]", value)[-1] in _DOMAINS
    elif kind == "ip":
        known = 0 < int(value.split(".")[0][-3:]) < 224
    elif kind == "card":
        known = digits.startswith(_ISSUERS)
    else:
        known = digits.startswith(_CALLING) if strict else digits[0] not in "01"
    context = 1 if any(w in before for w in _CONTEXT[kind]) else 2
    free = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    return int(strict), int(known), context, int(free)


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that a span with each vote pattern is personal data.

    Two-class expectation-maximisation.  Each labeler has its own chance of
    each vote for true and for false spans; it starts as mostly right."""
    chance = np.empty((2, patterns.shape[1], 3))
    chance[1], chance[0] = (0.2, 0.7, 0.1), (0.7, 0.2, 0.1)
    prior, columns = 0.5, np.arange(patterns.shape[1])
    for _ in range(rounds):
        like = np.log(chance[:, columns, patterns]).sum(axis=2)
        odds = np.clip(like[0] - like[1] + np.log((1 - prior) / prior), -500, 500)
        true = 1 / (1 + np.exp(odds))
        for label, share in ((1, true), (0, 1 - true)):
            for vote in range(3):
                chance[label, :, vote] = ((patterns == vote) * (share * counts)[:, None]).sum(axis=0) + (5 * (0.2, 0.7, 0.1)[vote] if label else 5 * (0.7, 0.2, 0.1)[vote])
        chance /= chance.sum(axis=2, keepdims=True)
        prior = (true @ counts + 1) / (counts.sum() + 2)
    return true


def _features(kind: str, pattern: tuple[int, ...]) -> np.ndarray:
    return np.array([1.0, *(kind == k for k in KINDS), *(v == x for v in pattern for x in (0, 1))])


def fit_span_classifier(docs: DataFrame) -> list[float]:
    """Weights of the span classifier, learned from the spans of all documents.

    Only the number of spans per kind and vote pattern leaves the tasks: a few
    hundred rows at any size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                base = base_spans(text)
                seen.update((s[0], *votes(text, s, True)) for s in base)
                seen.update((s[0], *votes(text, s, False)) for s in loose_spans(text, base))
        yield pa.RecordBatch.from_pylist([{"pattern": " ".join(map(str, k)), "n": n} for k, n in seen.items()], pa.schema([("pattern", pa.string()), ("n", pa.int64())]))

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    if not rows:
        return [0.0] * len(_features("email", (0, 0, 0, 0)))
    keys = [(k, *map(int, v)) for k, *v in (r.pattern.split() for r in rows)]
    counts = np.array([r.n for r in rows], float)
    true = estimate_reliability(np.array([k[1:] for k in keys]), counts)
    x, share = np.stack([_features(k[0], k[1:]) for k in keys]), counts / counts.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(300):  # Newton's method would need no more than this takes
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= 2.0 * (x.T @ ((p - true) * share) + 1e-4 * weights)
    return weights.tolist()


def all_spans(text: str, base: list[Span], weights: list[float]) -> list[Span]:
    """Base spans and the candidates that the classifier accepts, in order."""
    added = [s for s in loose_spans(text, base) if _features(s[0], votes(text, s, False)) @ np.array(weights) > 0]
    return sorted(base + added, key=_order) if added else base


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_private_data(docs: DataFrame, weights: list[float]) -> DataFrame:
    """The personal data of every document (``doc_id``, ``text``), one row per row.

    Returns ``doc_id``, the number of base spans of each kind (``n_email, n_ip,
    n_card, n_phone``), ``base_sha256`` (SHA-256 of the base spans as text) and
    ``spans``, all spans as ``kind:start:end`` in code points, comma-joined.
    An empty or null text has no spans."""
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in BASE_KINDS), ("base_sha256", pa.string()), ("spans", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or ""
                base = base_spans(text)
                n = Counter(s[0] for s in base)
                rows.append((doc_id, *(n[k] for k in BASE_KINDS), hashlib.sha256(_written(base).encode()).hexdigest(), _written(all_spans(text, base, weights))))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """Replace spans by ``<KIND>``; where spans overlap, the first one counts."""
    parts, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            parts += [text[end:start], f"<{kind.upper()}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_private_data(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked, and ``n_chars``, if there
    is such a column, counted anew.  Other columns and null texts stay as they are."""
    at = docs.columns.index("text")

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else mask(t, all_spans(t, base_spans(t), weights)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    result = docs.mapInArrow(masked, docs.schema)
    if "n_chars" not in docs.columns:
        return result
    length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.char_length("text"))
    return result.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail, IP, card, phone and secret spans of every document."""
    docs = read_table(spark, base_dir, "documents")
    return find_private_data(docs, fit_span_classifier(docs))
