"""What a word is, for Spark expressions and for Python tasks alike.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. ``bytes.split`` cuts at the same six.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def word_count(text: Column) -> Column:
    """The number of words, without building the array."""
    # Without white space at the end, each run of it leads to a word, so no run is scanned twice.
    text = F.rtrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.length(F.regexp_replace(text, f"[{SPACE}]*[^{SPACE}]+", "x")).cast("long")
