"""Helpers for building synthetic trip data in tests."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripmarts.operators.staging import stage_trips
from tripmarts.schema import RAW_SCHEMA

NAN = float("nan")
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


def trip(
    at="2024-01-07 08:00:00",
    minutes=12.5,
    zones=(10, 20),
    fare=10.0,
    miles=2.5,
    total=15.0,
    tip=2.0,
    **other
):
    """Build a raw trip row, defaulting to a valid Sunday morning trip."""
    pickup = datetime.fromisoformat(at) if isinstance(at, str) else at
    row = {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": miles,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": zones[0],
        "dolocationid": zones[1],
        "payment_type": 1,
        "fare_amount": fare,
        "extra": 1.5,
        "mta_tax": 0.5,
        "tip_amount": tip,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": total,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "file_month": JANUARY,
    }
    assert set(other) <= set(row), other
    return row | other


def make_trips(count: int, at="2024-01-07 08:00:00", **fields) -> list[dict]:
    """Build ``count`` distinct trips with pickups one second apart."""
    return [
        trip(datetime.fromisoformat(at) + timedelta(seconds=offset), **fields)
        for offset in range(count)
    ]


def make_reversal(row: dict, **other) -> dict:
    return (
        row
        | {"fare_amount": -row["fare_amount"], "total_amount": -row["total_amount"]}
        | other
    )


def make_raw_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMA))


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_raw_table(rows), RAW_SCHEMA)


def make_staged_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stage_trips(make_raw_df(spark, rows))


def write_landing_file(
    directory: Path, filename: str, rows: Iterable[dict] | pa.Table
) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_raw_table(rows),
        directory / filename,
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in DataFrame order, as scalars for one column or tuples for several."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def make_edge_case_rows() -> list[dict]:
    """Build rows covering boundary values, missing values, duplicates and bad timestamps."""
    duplicate = trip("2024-01-09 10:00:00")
    cancelled = trip("2024-01-10 11:00:00", zones=(None, 20))
    return [
        dict.fromkeys(trip(), None) | {"file_month": JANUARY},
        *[trip(fare=fare) for fare in (0, 0.01, 0.1 + 0.2, 999.99, 1000, NAN, None)],
        *[trip(miles=miles) for miles in (0, 0.0005, 0.00001, 1.005, 99.99, 100, NAN)],
        *[trip(passenger_count=count) for count in (0, 0.5, 6, 7, NAN)],
        *[trip(minutes=minutes) for minutes in (0, -5, 1 / 60e6, 4000)],
        *[
            trip(fare=11 + i, total=total)
            for i, total in enumerate((0, NAN, 15.005, 0.004))
        ],
        *[
            trip(fare=21 + i, tip=tip)
            for i, tip in enumerate((None, NAN, -1, -0.0, 5000))
        ],
        *[
            trip(zones=zones)
            for zones in (
                (None, 20),
                (20, None),
                (None, None),
                (10, 10),
                (-1, 2**40),
                (0, 999),
            )
        ],
        # DST gap and overlap, fractional seconds and out-of-range years.
        trip("2024-03-10 01:50:00", minutes=80.5, file_month=MARCH),
        trip("2024-03-10 02:30:00", minutes=40.5, file_month=MARCH),
        trip("2024-11-03 01:30:00", minutes=45),
        trip("2024-01-08 09:00:00.120"),
        trip("2024-01-08 23:59:59.999999"),
        trip("1969-12-31 23:59:30.5"),
        trip("1970-01-01 00:00:10"),
        trip("2090-06-01 00:00:00"),
        # Duplicates that differ only in low-priority deduplication tiebreakers, validity or source file.
        *[duplicate] * 300,
        duplicate | {"ratecodeid": None},
        duplicate | {"vendorid": 0, "file_month": FEBRUARY},
        duplicate | {"extra": NAN, "tip_amount": 0.0},
        duplicate | {"total_amount": 0.0},
        # A chain of near-duplicates spanning midnight, then a trip one microsecond outside the tolerance.
        *[
            trip(at, fare=33)
            for at in (
                "2024-01-11 23:59:10",
                "2024-01-12 00:00:10",
                "2024-01-12 00:01:05",
            )
        ],
        trip("2024-01-12 00:02:05.000001", fare=33),
        make_reversal(cancelled),
        make_reversal(cancelled, file_month=MARCH),
        cancelled | {"file_month": FEBRUARY},
        make_reversal(trip("2024-01-10 12:00:00")),
        # Late-arriving trips, dated two and three days before the start of their file month.
        trip("2024-01-30 00:00:00", file_month=FEBRUARY),
        trip("2024-01-29 23:59:59", file_month=FEBRUARY),
        # Synthetic malformed device output.
        trip(fare=44, store_and_fwd_flag=" Ｎ\t'é\" " * 400),
    ]
