"""Deduplicate trips and gather them by pickup date, as storing them needs, in one shuffle instead of two."""

import math
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    unix_date,
    xxhash64,
)

from tripmarts.functions.clock import date_of
from tripmarts.operators.profiling import DateCount
from tripmarts.operators.staging import to_staged_rows, keep_survivors, valid_reports
from tripmarts.schema import STAGED_COLUMNS, TRIP_KEY
from tripmarts.session import advisory_partition_bytes

_SHUFFLED_BYTES_PER_TRIP = 40
# Trip keys are hashed into this many cells to spot those that are reported very often.
_CELLS = 4096
_EPOCH = date(1970, 1, 1)


def _partition_count_for_day(day: Column, parts: dict[int, int]) -> Column:
    """Look a day's number up in an array, which unlike a map takes constant time. Other days have one part."""
    if not parts:
        return lit(1)
    days = range(min(parts), max(parts) + 1)
    table = expr(f"array({', '.join(str(parts.get(number, 1)) for number in days)})")
    return coalesce(get(table, day - days.start), lit(1))


def deduplicate_by_date(
    reports: DataFrame, known: Mapping[date, DateCount] | None = None
) -> DataFrame:
    """``keep_survivors``, with each pickup date in as few partitions as its size allows.

    A first pass over the keys counts the reports, so that busy dates can be split by the hash of the key.
    It also finds the cells of keys that are far fuller than the rest. Only their reports are deduplicated
    beforehand, so that a trip reported a billion times is no hot spot.

    Counts per date that are already ``known`` spare that pass if no hour overfills a task: all reports of a
    trip share its pickup time, so then no trip can. They only guide the split and may be too high.
    """
    day = unix_date(date_of("pickup_datetime"))
    key_hash = xxhash64(*TRIP_KEY)
    cell = pmod(key_hash, lit(_CELLS))
    task_rows = (
        advisory_partition_bytes(reports.sparkSession) / _SHUFFLED_BYTES_PER_TRIP
    )
    if known is not None and all(
        count.busiest_hour <= task_rows for count in known.values()
    ):
        by_day, by_cell = {
            (pickup_date - _EPOCH).days: count.rows
            for pickup_date, count in known.items()
        }, {}
    else:
        counts = (
            reports.select(posexplode(array(day, cell)))
            .groupBy("pos", "col")
            .count()
            .collect()
        )
        by_day, by_cell = (
            {key: count for kind, key, count in counts if kind == wanted}
            for wanted in (0, 1)
        )

    usual = sum(by_cell.values()) / _CELLS
    if crowded := [
        number for number, count in by_cell.items() if count > usual + task_rows
    ]:
        reports = reports.filter(~cell.isin(crowded)).unionByName(
            keep_survivors(reports.filter(cell.isin(crowded)))
        )
    parts = {
        number: math.ceil(count / task_rows)
        for number, count in by_day.items()
        if count > task_rows
    }
    places = {"day": day, "part": pmod(key_hash, _partition_count_for_day(day, parts))}
    return keep_survivors(
        reports.withColumns(places).repartition(*places), also_by=places
    ).drop(*places)


def trips_by_date(
    raw: DataFrame,
    needs: Collection[str] = STAGED_COLUMNS,
    known: Mapping[date, DateCount] | None = None,
) -> DataFrame:
    """The staged trips of some raw rows, as a table holds them and gathered for writing to it."""
    return to_staged_rows(deduplicate_by_date(valid_reports(raw, needs), known), needs)
