"""Text rules: white space, parenthesised codes, slugs, abbreviations and split notes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine import settings

# (?U) makes \s match every Unicode space (no-break space included), as a text editor
# and the upstream systems see it; plain Java \s only knows ASCII white space.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# One '(' up to the next ')' on the same line, with the white space before it. The match
# is not nesting-aware: 'X (b (c) d)' loses '(b (c)' and keeps ' d)'.
_PARENTHESISED = r"(?U)\s*\([^)\n]*\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, NBSP)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def strip_parentheticals(c: Column | str) -> Column:
    """Drop every '(...)' group with the spaces before it, then strip the result."""
    return strip(F.regexp_replace(_col(c), _PARENTHESISED, ""))


def spaces_to_dashes(c: Column | str) -> Column:
    """Slug used in SKU keys: each single space becomes a dash."""
    return F.replace(_col(c), F.lit(" "), F.lit("-"))


def dots_to_dashes(c: Column | str) -> Column:
    """Style code slug: '10.00042' becomes '10-00042'."""
    return F.replace(_col(c), F.lit("."), F.lit("-"))


def expand_abbreviations(c: Column | str,
                         pairs: Iterable[tuple[str, str]] = settings.ABBREVIATIONS) -> Column:
    """Replace each abbreviation in order, as case-sensitive plain substrings.

    Word boundaries are ignored on purpose: '200ML' becomes '200MANGA LONGA', which is what
    the storefront has always shown.
    """
    out = _col(c)
    for short, long in pairs:
        out = F.replace(out, F.lit(short), F.lit(long))
    return out


def product_name(description: Column | str) -> Column:
    """Storefront name: parenthesised groups removed, stripped, abbreviations expanded."""
    return expand_abbreviations(strip_parentheticals(description))


def product_title(name: Column | str, suffix: str) -> Column:
    """Search-engine title: the name, ' | ', then the tenant's title suffix."""
    return F.concat(_col(name), F.lit(" | "), F.lit(suffix))


def note_part(note: Column | str, index: int,
              missing: str = settings.TEXT_MISSING) -> Column:
    """Part ``index`` (0-based) of a '|'-separated note, stripped; empty or absent parts
    become the placeholder. The note is split on every '|', so extra parts are ignored."""
    part = strip(F.get(F.split(_col(note), r"\|"), index))
    return F.coalesce(F.nullif(part, F.lit("")), F.lit(missing))


def care_text(code: Column | str, text_1: str, text_2: str) -> Column:
    """Decode a wash-care code, compared stripped and upper-cased."""
    key = F.upper(strip(code))
    return (F.when(key == settings.CARE_CODE_1, F.lit(text_1))
            .when(key == settings.CARE_CODE_2, F.lit(text_2))
            .otherwise(F.lit(settings.CARE_UNKNOWN)))


def contains_term(haystack: Column, term: str) -> Column:
    """Plain substring test (no wildcards) of an already lower-cased text."""
    return F.instr(haystack, F.lit(term)) > 0
