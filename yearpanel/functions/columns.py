"""Column expressions for the panel's cleaning and ranking rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_usable_value(value="value") -> Column:
    """True when the measure is present: not null and not NaN. Zeros count."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def is_digit_text(text="date") -> Column:
    """True when the text is one or more ASCII digits and nothing else.

    ``\\z`` anchors at the very end, so a trailing newline does not pass.
    Null gives null.
    """
    return _col(text).rlike(r"^[0-9]+\z")


def text_year(text="date") -> Column:
    """The text read as an integer year; null when it is not a whole number
    that fits an int. Never raises, even under ANSI mode."""
    t = _col(text)
    return F.when(is_digit_text(t), t.try_cast("int"))


def first_four_year(text="date") -> Column:
    """The year formed by the first four characters of the text, as in
    ``2021`` for ``2021Q3``; null when those are not four digits."""
    head = F.substring(_col(text), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}\z"), head.cast("int"))


def whole_year(text="date") -> Column:
    """The year when the text is exactly four digits, else null."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}\z"), t.cast("int"))


def is_ranked_region(region="region") -> Column:
    """Rows that take part in ranking: the region is neither null nor the
    text ``nan`` that an older loader stored for aggregates."""
    r = _col(region)
    return r.isNotNull() & (r != F.lit("nan"))
