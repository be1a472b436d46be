"""Column expressions that turn raw text cells into typed warehouse values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  Cells are text exactly as the pipeline wrote them; a cell is
*missing* when it is null or one of :data:`viroscope.schemas.NA_TOKENS`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viroscope.schemas import NA_TOKENS

# Wide decimal that any plain or scientific-notation number passes through
# before it is truncated to an integer.
_WIDE = T.DecimalType(38, 10)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True for a null cell or an NA token (exact match, no trimming)."""
    c = _c(c)
    return c.isNull() | c.isin(*NA_TOKENS)


def present(c) -> Column:
    """The cell, or null when it is missing."""
    c = _c(c)
    return F.when(~is_missing(c), c)


def to_int(c) -> Column:
    """Integer value of a present cell, dropping any fraction ('12.0' gives 12).

    Null for a missing cell, a non-number or a value beyond 32 bits.
    """
    return present(c).try_cast(_WIDE).try_cast(T.IntegerType())


def to_decimal(c, precision: int, scale: int) -> Column:
    """Decimal rounded half away from zero to ``scale``; null when missing,
    unparseable or beyond ``precision``."""
    return present(c).try_cast(T.DecimalType(precision, scale))


def to_double(c) -> Column:
    return present(c).try_cast(T.DoubleType())


def fits_text(c, limit: int | None) -> Column:
    c = _c(c)
    return F.lit(True) if limit is None else (F.length(c) <= F.lit(limit))


SPACE = r"\s\x1c-\x1f"        # with (?U), all white space of Unicode and four separators


def parse_yes(c) -> Column:
    """True only when the cell, stripped of outer white space and lower-cased,
    is 'yes'; anything else, missing included, is false."""
    stripped = F.regexp_replace(_c(c), f"(?U)^[{SPACE}]+|[{SPACE}]+$", "")
    return F.coalesce(F.lower(stripped) == F.lit("yes"), F.lit(False))


def blank_to_null(c) -> Column:
    """Missing or all-white-space text becomes null; other text stays untrimmed."""
    c = present(c)
    return F.when(c.rlike(f"(?U)[^{SPACE}]"), c)


def with_default(value: Column, c, default) -> Column:
    """``value`` when the source cell is present, else ``default``.

    A present cell that fails to parse stays null rather than taking the default.
    """
    return F.when(is_missing(c), F.lit(default)).otherwise(value)


def parse_error(c, parsed: Column) -> Column:
    """True for a present cell whose parsed value is null (no number, overflow)."""
    return ~is_missing(c) & parsed.isNull()
