"""Text expressions for identifiers that arrive with stray spaces or case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def casefold(c) -> Column:
    """Caseless form: texts that Unicode case folding makes equal become equal.

    Upper case expands letters such as 'ß' to 'SS' and joins both small sigmas.  The capital 'ẞ'
    has no longer upper case and is made small first; the dotless 'ı' is not an 'i' and is kept
    aside as a private-use character.  The sigma must be made small before the final lower-casing,
    which would choose its form by position."""
    aside = "\ue0ff"
    upper = F.upper(F.translate(_col(c), "ẞı", "ß" + aside))
    return F.lower(F.translate(upper, "Σ" + aside, "σı"))


def normalize_spelling(c) -> Column:
    """Spelling-insensitive key: trimmed, inner white space runs made one space, case-folded."""
    return casefold(F.regexp_replace(strip_space(c), _INNER_SPACE, " "))
