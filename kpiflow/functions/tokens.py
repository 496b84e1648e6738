"""Positional attributes encoded in hyphen-delimited names.

Names such as ``Campaign-12-Lumora-Launch`` carry attributes by position. Tokens are taken
verbatim (no trimming, no case change); a position past the end is NULL and a NULL name gives
NULL everywhere. ``get`` is used instead of ``[]`` so that a short name yields NULL under ANSI
mode as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "-"


def tokens(name: Column | str, delimiter: str = DELIMITER) -> Column:
    col = F.col(name) if isinstance(name, str) else name
    # split takes a regex; escape the delimiter so any literal works
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return F.split(col, pattern, -1)


def token(name: Column | str, index: int, delimiter: str = DELIMITER) -> Column:
    """Token ``index`` (from 0) of the name, or NULL when absent."""
    return F.get(tokens(name, delimiter), F.lit(index))


def joined(name: Column | str, first: int = 0, second: int = 1, sep: str = "_", delimiter: str = DELIMITER) -> Column:
    """``token(first) + sep + token(second)``; NULL when either token is NULL."""
    return F.concat(token(name, first, delimiter), F.lit(sep), token(name, second, delimiter))


def token_count(name: Column | str, delimiter: str = DELIMITER) -> Column:
    """Number of tokens; NULL for a NULL name."""
    col = F.col(name) if isinstance(name, str) else name
    return F.when(col.isNotNull(), F.size(tokens(col, delimiter)))
