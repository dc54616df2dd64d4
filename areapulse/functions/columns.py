"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat_ws, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Return the top-level column with this exact name, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Predicate pushdown inlines an ordinary expression into each downstream filter on it, which repeats the parsing.
    The output of a generator is never inlined.
    """
    return explode(array(value))


def concat_row(*columns: ColumnOrName, separator: str = "-") -> Column:
    """Concatenate columns as strings, skipping nulls."""
    return concat_ws(
        separator, *(as_column(column).cast("string") for column in columns)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(operator.and_, conditions)
