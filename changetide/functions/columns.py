"""General helpers for building expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, inline, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL's three-valued AND."""
    return reduce(operator.and_, conditions)


def expand_once(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    With a plain ``struct.*``, predicate pushdown copies the whole expression into each filter, so
    a record is parsed once per predicate. Spark does not push those filters below a generator.
    """
    return inline(array(struct))


def to_decimal(number: ColumnOrName) -> Column:
    """Cast an integer to an exact decimal, for products that could overflow 64 bits."""
    return as_column(number).cast("decimal(38,0)")


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the implicit cast to double that ``/`` applies."""
    return call_function("div", as_column(dividend), lit(divisor))
