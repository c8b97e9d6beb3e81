"""Ingestion of monthly trip files. A delivery is a Parquet file or directory named ``*.parquet``."""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.types import StructField, StructType

from tripmarts.functions.clock import from_micros
from tripmarts.functions.columns import quote_identifier
from tripmarts.operators.conform import align_columns, nan_to_null, union_by_name
from tripmarts.session import run_concurrently
from tripmarts.sources.files import SharedPath

log = logging.getLogger(__name__)

# File name templates for a monthly delivery at the origin and in the landing directory.
ORIGIN_NAME = "yellow_tripdata_{:%Y-%m}.parquet"
LANDING_NAME = "yellow_tripdata_{:%Y_%m}.parquet"

_FILE_MONTH_PATTERN = r"(\d{4})[-_](0[1-9]|1[0-2])\.parquet"
_NANOS_TIMESTAMP_PATTERN = r"\(TIMESTAMP\(NANOS,\w+\)\)( = \d+)?$"
_MANIFEST_FILE = "_receipt.json"


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` through the month of ``end``."""
    month_indexes = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indexes]


def parse_file_month(file_name: str) -> date | None:
    match = re.search(_FILE_MONTH_PATTERN, file_name)
    return date(int(match[1]), int(match[2]), 1) if match else None


def list_deliveries(spark: SparkSession, directory: str) -> list[SharedPath]:
    """List the deliveries directly in ``directory``, oldest month first, skipping hidden and non-Parquet entries."""
    root = SharedPath(spark, directory)
    names = [
        name
        for name in root.names()
        if name.endswith(".parquet") and name[0] not in "._"
    ]
    if not names:
        log.warning("There is no *.parquet delivery in %s.", directory)
    return [
        root / name
        for name in sorted(names, key=lambda name: parse_file_month(name) or date.max)
    ]


def _read_parquet_columns(delivery: SharedPath) -> dict[str, str]:
    data_file = delivery.first_data_file()
    return data_file.parquet_columns() if data_file else {}


def scan_delivery(delivery: SharedPath) -> DataFrame:
    """Read a delivery with its source schema, truncating nanosecond timestamps to timezone-naive microseconds."""
    spark, path = delivery.spark, str(delivery)
    nanos_columns = [
        name
        for name, declaration in _read_parquet_columns(delivery).items()
        if re.search(_NANOS_TIMESTAMP_PATTERN, declaration)
    ]
    if not nanos_columns:
        return spark.read.parquet(path)
    # Spark only reads nanosecond timestamps as longs. Inferring that needs a legacy config, so isolate it in a session.
    inference_session = spark.newSession()
    inference_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.schema(inference_session.read.parquet(path).schema).parquet(path)
    micros_sql = "{0} div 1000 - int({0} % 1000 < 0)"
    return df.withColumns(
        {
            name: from_micros(expr(micros_sql.format(quote_identifier(name))))
            for name in nanos_columns
        }
    )


def has_rows(delivery: SharedPath) -> bool:
    return (
        delivery.first_data_file() is not None and not scan_delivery(delivery).isEmpty()
    )


def read_stored_schema(delivery: SharedPath) -> StructType:
    """Return a delivery's schema with its stored nullability. Spark's reader marks every column nullable."""
    required_columns = {
        name
        for name, declaration in _read_parquet_columns(delivery).items()
        if declaration.startswith("required")
    }
    return StructType(
        [
            StructField(field.name, field.dataType, field.name not in required_columns)
            for field in scan_delivery(delivery).schema
        ]
    )


def _align_delivery(delivery: SharedPath) -> DataFrame:
    df = align_columns(scan_delivery(delivery))
    file_month = coalesce("file_month", lit(parse_file_month(delivery.name)))
    return df.withColumns({"file_month": file_month, "source_file": lit(delivery.name)})


def align_deliveries(
    spark: SparkSession, deliveries: Sequence[SharedPath]
) -> DataFrame:
    """Read each delivery with its own schema, align it to the raw schema and union them; see ``align_columns``.

    ``source_file`` holds the delivery's file name. A missing ``file_month`` is parsed from that name.
    """
    if not deliveries:
        return align_columns(spark.range(0).select(lit("").alias("source_file")))
    return union_by_name(map(_align_delivery, deliveries))


def read_deliveries(spark: SparkSession, deliveries: Sequence[SharedPath]) -> DataFrame:
    """Read deliveries in the raw table's format: apply ``align_deliveries`` and replace NaN with null."""
    return nan_to_null(align_deliveries(spark, deliveries))


def read_delivery(delivery: SharedPath) -> DataFrame:
    return read_deliveries(delivery.spark, [delivery])


def read_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read all deliveries in a directory into one DataFrame."""
    return read_deliveries(spark, list_deliveries(spark, directory))


def find_month_delivery(directory: SharedPath, month: date) -> SharedPath | None:
    """Find a month's delivery by its origin or landing name. Log a warning and return None if it is missing."""
    for name_template in (ORIGIN_NAME, LANDING_NAME):
        if (delivery := directory / name_template.format(month)).exists():
            return delivery
    log.warning("No delivery for %s in %s; skipping it.", f"{month:%Y-%m}", directory)
    return None


def read_months(
    spark: SparkSession, directory: str, months: Iterable[date]
) -> DataFrame:
    """Read the given months' deliveries in place into one DataFrame, skipping missing months."""
    root = SharedPath(spark, directory)
    return read_deliveries(
        spark,
        [
            delivery
            for month in months
            if (delivery := find_month_delivery(root, month))
        ],
    )


def audit_deliveries(
    spark: SparkSession, deliveries: Sequence[SharedPath]
) -> DataFrame:
    """Return the row and column counts of each delivery as received. Only Parquet footers are read."""

    def audit_file(file_name: str, df: DataFrame) -> DataFrame:
        counts_df = df.agg(lit(file_name), count("*"), lit(len(df.columns)))
        return counts_df.toDF("file_name", "row_count", "column_count")

    audit_dfs = [
        audit_file(delivery.name, scan_delivery(delivery)) for delivery in deliveries
    ]
    return (
        union_by_name(audit_dfs)
        if audit_dfs
        else audit_file("", spark.range(0)).limit(0)
    )


def fetch_months(
    spark: SparkSession, origin_dir: str, landing_dir: str, months: Iterable[date]
) -> DataFrame:
    """Copy the requested months from ``origin_dir`` to ``landing_dir`` concurrently and return a status row for each.

    An unpublished month is reported as missing, and the others are still fetched.
    """
    months = sorted({month.replace(day=1) for month in months})
    if not months:
        raise ValueError("No month was requested.")
    landing_path = SharedPath(spark, landing_dir)
    landing_path.make_folder()

    def fetch_month(month: date) -> DataFrame:
        delivery = find_month_delivery(SharedPath(spark, origin_dir), month)
        file_name = LANDING_NAME.format(month) if delivery else None
        landed_df = (
            _copy_to_landing(delivery, landing_path, file_name)
            if delivery
            else spark.range(0)
        )
        return landed_df.agg(
            lit(month).alias("file_month"),
            lit("fetched" if delivery else "missing").alias("status"),
            lit(file_name).cast("string").alias("file_name"),
            count("*").alias("row_count"),
        )

    return union_by_name(
        run_concurrently(spark, [partial(fetch_month, month) for month in months])
    )


def _copy_to_landing(
    delivery: SharedPath, landing_path: SharedPath, file_name: str
) -> DataFrame:
    """Copy a delivery and return the landed rows, skipping the copy if both source and target are unchanged.

    Executors write to a hidden temporary directory, so loaders never see a partial delivery. Any previous
    copy is archived in ``_superseded``.
    """
    spark = landing_path.spark
    target = landing_path / file_name
    manifest_path = target / _MANIFEST_FILE
    if not (
        manifest_path.exists()
        and manifest_path.read_text() == _build_manifest(delivery, target)
    ):
        temp_dir = landing_path / f".incoming-{uuid.uuid4().hex}"
        scan_delivery(delivery).write.parquet(str(temp_dir))
        (temp_dir / _MANIFEST_FILE).write_new_text(_build_manifest(delivery, temp_dir))
        if target.exists():
            archive_dir = landing_path / "_superseded" / uuid.uuid4().hex
            archive_dir.make_folder()
            target.rename(archive_dir / file_name)
        temp_dir.rename(target)
    return spark.read.parquet(str(target))


def _build_manifest(delivery: SharedPath, copy_path: SharedPath) -> str:
    copy_fingerprints = {
        name: fingerprint
        for name, fingerprint in copy_path.stamps().items()
        if name != _MANIFEST_FILE
    }
    return json.dumps(
        {
            "origin": str(delivery),
            "files": delivery.stamps(),
            "copy": copy_fingerprints,
        },
        sort_keys=True,
    )
