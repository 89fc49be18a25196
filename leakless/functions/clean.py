"""Cleaning expressions: whitespace, numeric parsing, markers, flags and codes.

All are native Column expressions, so they stay inside whole-stage codegen.
Under ANSI mode a bad cast raises, so parsing goes through a pattern check
first and ``NaN`` / infinity never leak into the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def col(name: str) -> Column:
    """Column reference that tolerates names with dashes or dots."""
    return F.col(f"`{name}`")


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def to_number(c: Column) -> Column:
    """Parse text as a double; text that is not a finite decimal number becomes null."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def binarize_label(c: Column, positive: str) -> Column:
    """Remove every period, strip, then 1 if equal to ``positive`` else 0 (null gives 0)."""
    text = strip(F.regexp_replace(c, r"\.", ""))
    return F.coalesce((text == F.lit(positive)).cast("int"), F.lit(0))


def clean_label_text(c: Column) -> Column:
    """Label text with every period removed, then stripped."""
    return strip(F.regexp_replace(c, r"\.", ""))


def markers_to_null(c: Column, markers: tuple[str, ...] = ("?",)) -> Column:
    """Replace marker values by null."""
    return F.when(~c.isin(*markers), c)


def is_missing(c: Column, markers: tuple[str, ...] = ()) -> Column:
    """True when the value is null or one of the markers."""
    if markers:
        return c.isNull() | c.isin(*markers)
    return c.isNull()


def normalize_yes_no(c: Column) -> Column:
    """Strip and upper-case; Y/1 -> 'Y', N/0 -> 'N', null -> 'MISSING', other text -> 'OTHER'."""
    s = F.upper(strip(c))
    return (F.when(c.isNull(), F.lit("MISSING"))
            .when(s.isin("Y", "1"), F.lit("Y"))
            .when(s.isin("N", "0"), F.lit("N"))
            .otherwise(F.lit("OTHER")))


def decode(c: Column, mapping: dict, default: str, null_as=None, truncate: bool = False) -> Column:
    """Map codes to labels; anything unmapped (or null) gets ``default``.

    ``null_as`` replaces a null code before mapping; ``truncate`` drops the
    fractional part of a numeric code first.
    """
    code = c
    if null_as is not None:
        code = F.coalesce(code, F.lit(null_as))
    if truncate:
        code = code.cast("double")
        code = F.when(code >= 0, F.floor(code)).otherwise(F.ceil(code))
    out = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def finite_or_zero(c: Column) -> Column:
    """Null, NaN and +/- infinity become 0."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip into [lo, hi] keeping nulls null (``greatest`` would turn null into the bound)."""
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b, null when either is null or b is 0."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def log1p_safe(c: Column) -> Column:
    """ln(1 + x), null for null input or x <= -1."""
    return F.when(c > -1, F.log1p(c))
