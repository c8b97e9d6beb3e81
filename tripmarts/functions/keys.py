"""Build the trip id, a surrogate key hashed from the trip's natural key."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, md5

from tripmarts.functions.columns import ColumnOrName, as_column
from tripmarts.schema import TRIP_KEY

# Hash input format: separator, null placeholder and final field. Changing any of them
# changes every existing trip id.
SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
FINAL_FIELD = "1"

_DECIMAL_FIELDS = ("passenger_count", "fare_amount", "trip_distance")
# Enough for the smallest double, 4.9e-324.
_MAX_DECIMAL_PLACES = 325


def format_plain_decimal(name: str) -> Column:
    """Format a double column as the shortest decimal string without scientific notation: 10, 2.5, 0.0005.

    A cast would produce 10.0, and uses scientific notation below 1e-3 and at or above 1e7. The last
    branch handles any number; the others are fast paths.
    """
    return expr(f"""
        CASE WHEN abs({name}) < 1e7 AND {name} = rint({name}) THEN string(bigint({name}))
             WHEN abs({name}) < 1e7 AND abs({name}) >= 1e-3 THEN string({name})
             ELSE format_number({name}, '0.' || repeat('#', {_MAX_DECIMAL_PLACES}))
        END""")


def surrogate_key(*fields: ColumnOrName) -> Column:
    """Return the hex MD5 of the concatenated fields. Nulls use a placeholder, so their position affects the hash."""
    null_placeholder = lit(NULL_PLACEHOLDER)
    string_fields = [
        coalesce(as_column(field).cast("string"), null_placeholder) for field in fields
    ]
    return md5(concat_ws(SEPARATOR, *string_fields))


def trip_id() -> Column:
    """Return the trip's surrogate key. Expects staged column names and types."""
    fields = [
        format_plain_decimal(name) if name in _DECIMAL_FIELDS else name
        for name in TRIP_KEY
    ]
    return surrogate_key(*fields, lit(FINAL_FIELD))
