"""Null handling and column expression helpers shared by all reports."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_all(**expressions: Column) -> list[Column]:
    """Alias each expression to its keyword argument name."""
    return [expression.alias(name) for name, expression in expressions.items()]


def present(*values: ColumnOrName) -> Column:
    """Return true where all values are non-null."""
    return reduce(and_, (to_column(value).isNotNull() for value in values))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def null_to_zero(col: ColumnOrName) -> Column:
    return F.coalesce(to_column(col), F.lit(0))


def total(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(col))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [F.sum(name).alias(name) for name in names]


def null_if_negative(col: ColumnOrName) -> Column:
    """Replace negative values with null so that aggregates ignore invalid amounts."""
    return F.when(to_column(col) >= 0, to_column(col))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` where the denominator is positive, otherwise null."""
    return F.when(
        to_column(denominator) > 0, to_column(numerator) / to_column(denominator)
    )


def has_multiple_values(col: ColumnOrName) -> Column:
    """Return whether a group has at least two distinct values. This aggregate is exact, unlike a variance check."""
    return null_to_false(F.min(col) < F.max(col))


def stddev_or_null(col: ColumnOrName) -> Column:
    """Return a group's sample standard deviation, or null if it has fewer than two distinct values."""
    return F.when(has_multiple_values(col), F.stddev_samp(col))


def parse_comma_list(col: ColumnOrName) -> Column:
    """Split a manually entered comma-separated list into trimmed, uppercase, non-empty entries."""
    return F.array_remove(
        F.transform(F.split(F.upper(col), ","), lambda entry: F.trim(entry)), ""
    )
