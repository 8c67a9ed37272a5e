"""Helpers for building column expressions."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*alias_columns(fields))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def first_match(cases: Mapping[Any, Column], otherwise: Any = None) -> Column:
    """Return the first key of `cases` whose condition is true, defaulting to `otherwise`."""
    (label, condition), *rest = cases.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def translate(
    column: ColumnOrName, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Look up a column's values in a small Python mapping, defaulting to `otherwise`."""
    value = as_column(column)
    return coalesce(
        *(when(value == key, result) for key, result in mapping.items()), lit(otherwise)
    )


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only A-Z, so characters such as the Kelvin sign never become ASCII letters."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark re-evaluates an expression captured by a lambda for every array element. Only the lambda's own
    argument is guaranteed to be evaluated once.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]
