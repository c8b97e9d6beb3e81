"""Small helpers shared by the expression builders."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a source column name that may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, shallow enough to plan even with thousands of them."""
    if mid := len(conditions) // 2:
        return any_of(conditions[:mid]) | any_of(conditions[mid:])
    return conditions[0] if conditions else lit(False)


def null_as_false(condition: Column) -> Column:
    """Coalesce null to false so the condition is safe to negate or group by."""
    return coalesce(condition, lit(False))


def or_zero(column: ColumnOrName) -> Column:
    return coalesce(column, lit(0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(100.0 * as_column(numerator), denominator)
