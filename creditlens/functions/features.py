"""Feature formulas of the training table, as Spark column expressions.

Every formula is null-safe and never raises under ANSI mode: divisions
use ``try_divide`` so a zero or NULL divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = -365.0

# Fixed category codes: exact, case-sensitive text matches; anything else is 0.
CASH_LOAN_TEXT = "Cash loans"
MALE_TEXT = "M"
EDUCATION_CODES = {
    "Higher education": 3,
    "Incomplete higher": 2,
    "Secondary / secondary special": 1,
}


def safe_ratio(numerator: str | Column, divisor: str | Column) -> Column:
    """numerator / divisor as a double; NULL when the divisor is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(divisor) if isinstance(divisor, str) else divisor
    return F.try_divide(num.cast("double"), den.cast("double"))


def days_to_years(days: str | Column) -> Column:
    """Day offset before the application to years; 0 days gives +0.0."""
    d = F.col(days) if isinstance(days, str) else days
    return d.cast("double") / F.lit(DAYS_PER_YEAR) + F.lit(0.0)


def positive_flag(col: str | Column) -> Column:
    """1 when the value is > 0, otherwise 0 (NULL included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def mean_with_missing_as_zero(cols: list[str]) -> Column:
    """Sum of the columns with NULL as 0, always divided by their number."""
    total = sum((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))
    return total / F.lit(float(len(cols)))


def null_count(cols: list[str]) -> Column:
    """How many of the columns are NULL."""
    return sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))


def exact_flag(col: str, text: str) -> Column:
    """1 when the column equals ``text`` exactly, else 0 (NULL included)."""
    return F.when(F.col(col) == F.lit(text), F.lit(1)).otherwise(F.lit(0)).cast("long")


def education_code(col: str) -> Column:
    """Ordinal education code; unknown, variant spellings and NULL give 0."""
    expr = None
    for text, code in EDUCATION_CODES.items():
        cond = F.col(col) == F.lit(text)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(0)).cast("long")
