"""General-purpose helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def total(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return true if none of the named columns is null."""
    return all_of(F.isnotnull(name) for name in col_names)


def nan_to_null(value: ColumnOrName) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def finite(value: ColumnOrName) -> Column:
    """Return the value, or null if it is infinite or NaN."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def first_match(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first rule whose condition is true."""
    (label, condition), *rest = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]
