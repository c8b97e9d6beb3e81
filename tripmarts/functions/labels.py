"""Display labels for codes and formatting for metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    format_string,
    get,
    lit,
    map_from_arrays,
    translate,
    try_element_at,
    when,
)

from tripmarts.functions.columns import ColumnOrName, as_column

# Payment codes mapped to the labels used in the marts.
PAYMENT_METHODS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
UNKNOWN = "Unknown"

# Weekday names, indexed 0 to 6.
WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def payment_label(code: ColumnOrName) -> Column:
    """Return the payment method name, or 'Unknown' for a null or unmapped code."""
    label_map = map_from_arrays(
        lit(list(PAYMENT_METHODS)), lit(list(PAYMENT_METHODS.values()))
    )
    return coalesce(try_element_at(label_map, code), lit(UNKNOWN))


def weekday_name(weekday: ColumnOrName) -> Column:
    return get(lit(list(WEEKDAYS)), weekday)


def revenue_trend(change: ColumnOrName) -> Column:
    """Label a change as 'Growth' if positive, 'Decline' if negative, or 'Stable' if zero or null."""
    change = as_column(change)
    return when(change > 0, "Growth").when(change < 0, "Decline").otherwise("Stable")


def route_label(pickup_zone: ColumnOrName, dropoff_zone: ColumnOrName) -> Column:
    return format_string("Zone %d → Zone %d", pickup_zone, dropoff_zone)


def format_metric(
    value: ColumnOrName,
    decimal_places: int,
    *,
    prefix: str = "",
    suffix: str = "",
    commas: bool = True
) -> Column:
    """Format a metric for display, such as '$1,235', using half-even rounding. Nulls are preserved."""
    # Cast to decimal so floating-point error does not affect ties. Values that overflow are formatted directly.
    decimal_value = as_column(value).try_cast("decimal(38,9)")
    formatted = coalesce(
        format_number(decimal_value, decimal_places),
        format_number(value, decimal_places),
    )
    return concat(
        lit(prefix), formatted if commas else translate(formatted, ",", ""), lit(suffix)
    )
