"""Values as the text that a reader sees, following spreadsheet display patterns."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_format,
    lit,
    when,
)

from areapulse.functions.columns import ColumnOrName, as_column

_NUMBER_PATTERN = re.compile(
    r"(?P<currency>[$€£¥]?)(?P<whole>[#0,]+)(?:\.(?P<decimals>0+))?(?P<percent>%?)"
)
_DATE_PATTERN = re.compile(r"(?:(?:d{1,2}(?!d)|m{1,4}(?!m)|(?:yy){1,2}(?!y))[-/. ]?)+")

# Rounding to this many decimals first lets 12.349999999999998, meant as 12.35, go up like any other tie.
_PRE_ROUNDING_DECIMALS = 6


def format_type(pattern: str) -> str:
    """Classify a display pattern as ``NUMBER``, ``PERCENT`` or ``DATE``."""
    if _DATE_PATTERN.fullmatch(pattern):
        return "DATE"
    if _NUMBER_PATTERN.fullmatch(pattern):
        return "PERCENT" if pattern.endswith("%") else "NUMBER"
    raise ValueError(f"unsupported display pattern: {pattern!r}")


def format_number(value: ColumnOrName, pattern: str) -> Column:
    """Show a number by a pattern such as ``#,##0``, ``0.0`` or ``$#,###``.

    Ties go away from zero, a digit always precedes the point, and a shown zero has no sign.
    """
    parts = _NUMBER_PATTERN.fullmatch(pattern)
    if parts is None or parts["percent"]:
        raise ValueError(f"not a number pattern: {pattern!r}")
    decimals = parts["decimals"] or ""
    rounded = F.round(
        F.round(value, max(_PRE_ROUNDING_DECIMALS, len(decimals))), len(decimals)
    )
    digits = ("#,##0" if "," in parts["whole"] else "0") + (
        f".{decimals}" if decimals else ""
    )
    return concat(
        when(rounded < 0, "-").otherwise(""),
        lit(parts["currency"]),
        call_function("format_number", F.abs(rounded), lit(digits)),
    )


def format_percent(fraction: ColumnOrName, pattern: str) -> Column:
    """Show a fraction by a pattern such as ``0.0%``."""
    return concat(
        format_number(as_column(fraction) * 100, pattern.removesuffix("%")), lit("%")
    )


def format_date(day: ColumnOrName, pattern: str) -> Column:
    """Show a date by a pattern such as ``dd-mmm-yy``, with English month names."""
    return date_format(day, pattern.replace("m", "M"))


def format_display_text(value: ColumnOrName, pattern: str) -> Column:
    """Show a value by any supported pattern. A missing value shows as the empty string."""
    render = {"NUMBER": format_number, "PERCENT": format_percent, "DATE": format_date}[
        format_type(pattern)
    ]
    return coalesce(render(value, pattern), lit(""))
