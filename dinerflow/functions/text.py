"""Text helpers (Column -> Column), all built from Spark's own functions.

Several jobs need different notions of "white space", so each is named:

* ``trim_spaces``  removes leading and trailing U+0020 only (Spark's ``trim``);
  tabs, newlines and no-break spaces survive, as the cleaning jobs require.
* ``KEY_SPACE``    space, tab, line feed, carriage return and U+00A0, used for
  matching keys and counting words.
* ``UNICODE_SPACE`` every Unicode white-space or separator character, used for
  list items such as cuisines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, carriage return and no-break space.
KEY_SPACE = "[ \\t\\n\\r\\u00a0]"
# Unicode white space: ASCII controls tab to carriage return, the separators
# U+001C-U+001F, next line U+0085 and every Unicode space or line separator.
UNICODE_SPACE = "[\\t\\n\\x0b\\f\\r\\x1c-\\x1f\\x85\\p{Z}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 characters only."""
    return F.trim(_col(c))


def lower_trim(c) -> Column:
    """Lower-case (Unicode), then remove leading and trailing U+0020."""
    return F.trim(F.lower(_col(c)))


def trim_class(c, space_class: str) -> Column:
    """Remove leading and trailing runs of ``space_class`` characters."""
    return F.regexp_replace(_col(c), f"^{space_class}+|{space_class}+$", "")


def strip_non_alnum(c) -> Column:
    """Keep only ASCII letters, digits and U+0020."""
    return F.regexp_replace(_col(c), "[^a-zA-Z0-9 ]", "")


def text_key(c) -> Column:
    """Case- and padding-insensitive key: trim KEY_SPACE, then lower-case."""
    return F.lower(trim_class(c, KEY_SPACE))


def word_count(c) -> Column:
    """Number of maximal runs of characters other than KEY_SPACE."""
    return F.size(F.regexp_extract_all(_col(c), F.lit(f"[^ \\t\\n\\r\\u00a0]+"), F.lit(0)))


def name_key(c) -> Column:
    """Restaurant name key: lower-case, keep ASCII letters/digits/space,
    collapse runs of spaces, trim."""
    kept = F.regexp_replace(F.lower(_col(c)), "[^a-z0-9 ]", "")
    return F.trim(F.regexp_replace(kept, " +", " "))


def address_key(c) -> Column:
    """Address key: lower-case, collapse KEY_SPACE runs to one space, trim."""
    collapsed = F.regexp_replace(F.lower(_col(c)), f"{KEY_SPACE}+", " ")
    return F.trim(collapsed)


def digits_only(c) -> Column:
    """All ASCII digits of the text, in order ('' when there are none)."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def licence_key(c, min_digits: int = 8) -> Column:
    """Licence key: the ASCII digits of a licence text, null when fewer than
    ``min_digits`` (so prefixes, spacing and 'N/A' do not matter)."""
    d = digits_only(c)
    return F.when(F.length(d) >= min_digits, d)


def item_list(c, sep: str = ",") -> Column:
    """Split at ``sep``; trim Unicode white space, lower-case, drop empty items
    and repeats (keeping first occurrence order)."""
    items = F.transform(F.split(_col(c), sep), lambda x: F.lower(trim_class(x, UNICODE_SPACE)))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))
