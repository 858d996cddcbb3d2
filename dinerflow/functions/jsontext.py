"""JSON-as-text helpers built on Spark's JSON expressions.

Raw documents keep their data in object *keys* (city names, restaurant ids), so
objects are parsed as ``map<string,string>``: every member value comes back as
its JSON text (objects and arrays compacted, numbers as written, strings
unquoted).  Spark keeps repeated keys in such maps, in document order; the
helpers here resolve them the way a JSON loader does: a repeated key keeps the
position of its first occurrence and the value of its last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_TEXT = "map<string,string>"
ARRAY_TEXT = "array<string>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only_value(text, form: str, seal: tuple[str, str], sealed_by: Callable[[Column], Column]) -> Column:
    """The text parsed as one JSON value of type ``form``; null unless all of it is one.

    Spark's parser ignores what follows a complete value.  So the text is parsed as
    the first of two elements of an array.  The second holds the text's own SHA-256,
    within ``seal``; ``sealed_by`` reads it.  No text can supply it itself, so one that
    ends the array early, or adds elements to it, is told apart."""
    text = _col(text)
    mark = F.sha2(text, 256)
    pair = F.concat(F.lit("["), text, F.lit("," + seal[0]), mark, F.lit(seal[1] + "]"))
    values = F.from_json(pair, f"array<{form}>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(values) == 2) & (sealed_by(F.get(values, F.lit(1))) == mark), F.get(values, F.lit(0)))


def parse_object(text) -> Column:
    """Members of a JSON object as a map of JSON texts; null unless the text is
    a valid JSON object."""
    return _only_value(text, OBJECT_TEXT, ('{"', '":0}'), lambda last: F.get(F.map_keys(last), F.lit(0)))


def parse_array(text) -> Column:
    """Elements of a JSON array as JSON texts; null unless the text is a valid
    JSON array."""
    return _only_value(text, ARRAY_TEXT, ('["', '"]'), lambda last: F.get(last, F.lit(0)))


def parse_value(text) -> Column:
    """Any JSON value as its compact text, a string without its quotes; null for JSON
    null and for text that is not valid JSON."""
    return _only_value(text, "string", ('"', '"'), lambda last: last)


def is_json(text) -> Column:
    """Whether all of the text is one valid JSON value (null for null)."""
    text = _col(text)
    return F.coalesce(parse_value(text).isNotNull(), F.lit(False)) | text.rlike(r"^[ \\t\\r\\n]*null[ \\t\\r\\n]*$")


def json_status(text) -> Column:
    """'ok' for a JSON object, 'not_object' for any other valid JSON value and
    'invalid_json' for text that does not parse."""
    t = _col(text)
    return (
        F.when(parse_object(t).isNotNull(), F.lit("ok"))
        .when(is_json(t), F.lit("not_object"))
        .otherwise(F.lit("invalid_json"))
    )


def unique_members(m) -> Column:
    """Resolve repeated keys of a parsed object.

    Returns ``array<struct<key,value>>`` with one element per distinct key, in
    order of first occurrence, carrying the value of the last occurrence.  Maps
    without repeats are returned as they are; for the others the work is a sort
    of the members inside the row (O(n log n)), without a shuffle.
    """
    m = _col(m)
    entries = F.map_entries(m)
    no_repeats = F.size(F.array_distinct(F.map_keys(m))) == F.size(m)

    # (key, index, value), sorted by key then index: repeats become adjacent runs.
    ranked = F.array_sort(
        F.transform(
            entries,
            lambda e, i: F.struct(e["key"].alias("k"), i.alias("i"), e["value"].alias("v")),
        )
    )
    keys = F.transform(ranked, lambda e: e["k"])
    prev_keys = F.concat(F.array(F.lit(None).cast("string")), keys)
    next_keys = F.slice(keys, 2, F.greatest(F.size(keys) - 1, F.lit(0)))
    zipped = F.filter(
        F.arrays_zip(ranked.alias("cur"), prev_keys.alias("prev"), next_keys.alias("nxt")),
        lambda z: z["cur"].isNotNull(),
    )
    firsts = F.filter(zipped, lambda z: z["prev"].isNull() | (z["prev"] != z["cur"]["k"]))
    lasts = F.filter(zipped, lambda z: z["nxt"].isNull() | (z["nxt"] != z["cur"]["k"]))
    runs = F.transform(
        F.arrays_zip(firsts.alias("f"), lasts.alias("l")),
        lambda p: F.struct(
            p["f"]["cur"]["i"].alias("first"),
            p["f"]["cur"]["k"].alias("key"),
            p["l"]["cur"]["v"].alias("value"),
        ),
    )
    resolved = F.transform(
        F.array_sort(runs), lambda r: F.struct(r["key"].alias("key"), r["value"].alias("value"))
    )
    return F.when(m.isNull(), F.lit(None)).when(no_repeats, entries).otherwise(resolved)


def last_member(entries, name: str) -> Column:
    """Value text of the last member called ``name`` in ``map_entries`` output."""
    hits = F.filter(_col(entries), lambda e: e["key"] == F.lit(name))
    return F.try_element_at(hits, F.lit(-1))["value"]


def has_member(entries, name: str) -> Column:
    return F.exists(_col(entries), lambda e: e["key"] == F.lit(name))


def quote_json_string(c) -> Column:
    """JSON string literal of a text value (with quotes and escapes)."""
    return F.regexp_extract(F.to_json(F.array(_col(c))), "(?s)^\\[(.*)\\]$", 1)


def holds_text(entries, parent) -> Column:
    """``map_entries`` output in which strings that hold the text of a JSON object are
    quoted again, so that they aren't taken for objects.

    ``parent`` is the compact JSON text of the object with these entries.  Only a
    parent that has such a string is looked at closely."""
    entries, parent = _col(entries), _col(parent)

    def quoted(entry: Column) -> Column:
        literal = quote_json_string(entry["value"])
        was_text = entry["value"].startswith("{") & F.contains(parent, F.concat(F.lit(":"), literal))
        return F.struct(entry["key"].alias("key"), F.when(was_text, literal).otherwise(entry["value"]).alias("value"))

    return F.when(F.contains(parent, F.lit(':"{')), F.transform(entries, quoted)).otherwise(entries)


def member_json(parent, entries, name: str, absent: str) -> Column:
    """The member ``name`` of the object text ``parent`` as JSON text: ``absent`` when
    missing, 'null' for JSON null, and strings in quotes, also if they hold JSON.

    The text is parsed once more, for the type alone, where ``name`` is followed by a
    string somewhere.  A value with repeated keys has no such type, and is no string."""
    v = last_member(entries, name)
    kind = F.schema_of_variant(F.from_json(_col(parent), f"`{name}` variant")[name])
    is_text = F.when(F.contains(_col(parent), F.lit(f'"{name}":"')), kind == "STRING").otherwise(False)
    return (
        F.when(~has_member(entries, name), F.lit(absent))
        .when(v.isNull(), F.lit("null"))
        .when(F.coalesce(is_text, F.lit(False)), quote_json_string(v))
        .otherwise(v)
    )
