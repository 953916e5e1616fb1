"""Text expressions used by the listing cleaning jobs.

Java regular expressions need ``(?U)`` for ``\\s`` and ``\\b`` to cover Unicode
white space (no-break and narrow no-break spaces) and letters such as 'è'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" once trimmed and lower-cased.
MISSING_MARKERS = ["", "non disponible", "n/a", "na", "null", "none", "nan", "non renseigné", "non renseigne"]

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_NO_BREAK = "[\u00a0\u202f\u2007]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


# One anchored, case-insensitive pattern for all markers: a long text fails it after
# a few characters instead of being trimmed and lower-cased whole.
MARKER_PATTERN = "(?iU)^\\s*(?:" + "|".join(m.replace("/", "\\/") for m in MISSING_MARKERS if m) + ")?\\s*$"


def is_marker(c: Column | str) -> Column:
    """True when the text, trimmed and lower-cased, is a missing-value marker."""
    return col_of(c).rlike(MARKER_PATTERN)


def null_markers(c: Column | str) -> Column:
    """The value unchanged, or null when it is a missing-value marker."""
    c = col_of(c)
    return F.when(~is_marker(c), c)


def capitalize(c: Column | str) -> Column:
    """First character upper case, the rest lower case."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def no_break_to_space(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), _NO_BREAK, " ")


def collapse_spaces(c: Column | str) -> Column:
    """Trim and reduce inner runs of white space to one space."""
    return F.regexp_replace(strip_unicode(c), r"(?U)\s+", " ")


def decimal_or_null(text: Column) -> Column:
    """Digits-and-dots text as a double when it is one valid decimal number, else null."""
    return F.when(text.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double"))


def keep_digits_and_dots(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9.]", "")
