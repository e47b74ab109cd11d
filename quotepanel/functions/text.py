"""String expressions: white-space stripping, tickers from paths, strict dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (spaces, tabs, carriage
# returns, line feeds, no-break and other separators), plus the ASCII
# information separators that also count as white space in Python.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"


def strip_space(col: Column | str) -> Column:
    """Remove surrounding white space; plain ``trim`` only removes spaces."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def ticker_from_path(path: Column | str) -> Column:
    """Ticker of a landed file: the last path segment without a final ``.csv``."""
    c = F.col(path) if isinstance(path, str) else path
    name = F.substring_index(c, "/", -1)
    # Plain string functions rather than a regular expression: this runs on every landed line.
    return F.when(name.endswith(".csv"), name.substr(F.lit(1), F.length(name) - F.lit(4))).otherwise(name)


def date_text(col: Column | str) -> Column:
    """Date text stripped of padding; NULL when nothing is left."""
    return F.nullif(strip_space(col), F.lit(""))


def parse_trade_date(col: Column | str) -> Column:
    """Strict ``YYYY-MM-DD`` parse of padded date text.

    Returns NULL for missing and for malformed text; use :func:`date_status`
    to tell the two apart.  Impossible calendar days (``2021-02-30``,
    ``0000-00-00``) and other layouts (day-first, ``N/A``) do not parse.
    Stripping costs more than the parse, so text without padding is spared it.
    """
    raw, t = F.col(col) if isinstance(col, str) else col, date_text(col)
    return (F.when((F.length(raw) == 10) & (raw >= "0001") & raw.rlike(_DATE), raw.try_cast("date"))
            .when(t.rlike(_DATE), F.try_to_date(t, "yyyy-MM-dd")))


def date_status(col: Column | str) -> Column:
    """``'ok'``, ``'missing_date'`` (NULL or blank) or ``'malformed_date'``."""
    return (
        F.when(parse_trade_date(col).isNotNull(), F.lit("ok"))
        .when(date_text(col).isNull(), F.lit("missing_date"))
        .otherwise(F.lit("malformed_date"))
    )
