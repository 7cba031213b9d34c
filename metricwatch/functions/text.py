"""Text normalisation expressions."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space. trim() with no set only removes the plain space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Runs of letters, or runs of anything else, for per-word capitalisation.
_LETTER_RUNS = r"\p{L}+|[^\p{L}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; nulls stay null.

    Text that begins and ends with a visible ASCII character, as nearly all
    does, has nothing to remove; comparing its ends costs a fraction of a
    trim with a character set, which looks at every character.
    """
    text = _col(c)
    has_plain_ends = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(has_plain_ends, text).otherwise(F.trim(text, F.lit(WHITE_SPACE)))


def normalize_code(c: str | Column) -> Column:
    """SKU-style code: stripped and upper-cased."""
    return F.upper(strip_text(c))


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    ``initcap`` only splits on spaces, so 'smart-tv' would stay 'Smart-tv';
    splitting into letter and non-letter runs gives 'Smart-Tv'.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_LETTER_RUNS), 0)
    return F.when(_col(c).isNull(), None).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    )


def map_values(c: str | Column, mapping: Mapping[str, str], missing: str) -> Column:
    """Whole-value, case-sensitive alias map; unmapped values pass, null gets ``missing``."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    col = _col(c)
    return F.coalesce(F.try_element_at(lookup, col), col, F.lit(missing))
