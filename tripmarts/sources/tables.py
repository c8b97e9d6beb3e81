"""Versioned Parquet tables that remain readable during overwrites.

Overwriting a directory in place deletes the old data before the new data is committed. Instead, each write
goes to a new directory, and a small JSON manifest then lists the directories that make up the table::

    stg_taxi_trips/_versions/000000002.json
    stg_taxi_trips/write-5f1c.../folder_date=2024-01-07/part-....parquet

A job that fails before writing its manifest leaves the table unchanged. This module never deletes data; see
``Table.unused_folders``. A table supports one writer at a time and any number of readers.
"""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import lru_cache
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import hour

from tripmarts.functions.clock import date_of, date_ranges, month_of
from tripmarts.operators.conform import union_by_name
from tripmarts.operators.profiling import DateCount
from tripmarts.session import literal_table, write_partitioned
from tripmarts.sources.files import SharedPath

FOLDER_DATE = "folder_date"

# Each append adds a directory to every partition it writes. Compaction is worthwhile at this many or more.
CROWDED_FOLDERS = 16


class MissingTableError(LookupError):
    """Raised when a table is read before its first write."""


@dataclass(frozen=True)
class PartitionLayout:
    """Physical table layout: partitioned by day or month of ``date_column`` and sorted within each file.

    Partitioning allows pruning by date, and sorting allows data skipping through Parquet statistics. If
    ``noted_column`` is set, the table records that column's dates and row counts for each directory; a few
    outlier dates would make simple min/max statistics ineffective.
    """

    date_column: str | None = None
    folder_per: Literal["day", "month"] = "month"
    sort_by: tuple[str, ...] = ()
    noted_column: str | None = None

    def write(self, rows: DataFrame, path: str, gathered: bool = False) -> None:
        """Write ``rows`` to a new directory.

        Only sorted or daily layouts shuffle. Set ``gathered`` to skip rebalancing rows already clustered by date.
        """
        if not self.date_column:
            (rows.orderBy(*self.sort_by) if self.sort_by else rows).write.parquet(path)
            return
        to_period = date_of if self.folder_per == "day" else month_of
        rows = rows.withColumn(FOLDER_DATE, to_period(self.date_column))
        if self.sort_by or self.folder_per == "day":
            # Rebalancing splits a skewed partition across tasks and writes a small one as a single file.
            rows = rows if gathered else rows.hint("rebalance", FOLDER_DATE)
            rows.sortWithinPartitions(FOLDER_DATE, *self.sort_by).write.partitionBy(
                FOLDER_DATE
            ).parquet(path)
        else:
            write_partitioned(rows, path, FOLDER_DATE)

    def periods(self, dates: Collection[date]) -> set[date]:
        return {
            day if self.folder_per == "day" else day.replace(day=1) for day in dates
        }

    def falls_on(self, dates: Collection[date]) -> Column:
        return date_of(self.date_column).isin(sorted(dates))


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table. Version 0 means the table does not exist yet."""

    number: int = 0
    folders_by_schema: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    noted_ranges: dict[str, list[list[str]]] = field(default_factory=dict)
    noted_counts: dict[str, dict[str, list[int]]] = field(default_factory=dict)

    @property
    def folders(self) -> set[str]:
        return {
            folder for folders in self.folders_by_schema.values() for folder in folders
        }

    @property
    def periods(self) -> set[date]:
        """The partition dates (days or months) that contain rows."""
        return set(map(_parse_partition_date, self.folders)) - {None}

    @property
    def crowded_periods(self) -> set[date]:
        """The partition dates that need compaction because repeated appends left many small files."""
        folder_counts = Counter(map(_parse_partition_date, self.folders))
        return {
            period
            for period, count in folder_counts.items()
            if period and count >= CROWDED_FOLDERS
        }

    def folders_of(self, periods: Collection[date]) -> set[str]:
        return {
            folder
            for folder in self.folders
            if _parse_partition_date(folder) in periods
        }

    def folders_in_months(self, months: Collection[date] | None) -> set[str]:
        """Return the directories for the given month start dates, or all directories if ``months`` is None."""
        if months is None:
            return self.folders
        return self.folders_of(
            {period for period in self.periods if period.replace(day=1) in months}
        )

    def folders_holding(self, dates: Collection[date]) -> set[str]:
        """Return the directories that may contain rows whose ``noted_column`` falls on one of ``dates``."""
        iso_dates = [day.isoformat() for day in dates]
        return self.folders - {
            folder
            for folder, ranges in self.noted_ranges.items()
            if not any(
                start <= day <= end for start, end in ranges for day in iso_dates
            )
        }

    def date_counts(self) -> dict[date, DateCount] | None:
        """Return row counts per date of the layout's ``noted_column``, or None if any directory lacks counts."""
        if self.folders - self.noted_counts.keys():
            return None
        row_counts = Counter()
        peak_hour_counts = Counter()
        for counts in self.noted_counts.values():
            for day, (row_count, peak_hour_count) in counts.items():
                row_counts[day] += row_count
                peak_hour_counts[day] += peak_hour_count
        return {
            date.fromisoformat(day): DateCount(row_counts[day], peak_hour_counts[day])
            for day in row_counts
        }


def _parse_partition_date(folder: str) -> date | None:
    partition_value = folder.partition(f"/{FOLDER_DATE}=")[2]
    return (
        date.fromisoformat(partition_value) if partition_value[:1].isdigit() else None
    )


class Table:
    """A versioned table. A write's metadata (``notes``) is committed with its rows and persists in later versions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout = PartitionLayout(),
    ):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.layout = layout
        self._versions = self.path / "_versions"
        self._newest_seen = 0
        # Committed directories are immutable, so cache scans to avoid listing their files on every read.
        self._scan = lru_cache(maxsize=4)(self._scan)

    def version(self, number: int | None = None) -> TableVersion:
        """Load the given version, defaulting to the latest."""
        number = self._newest_number() if number is None else number
        return (
            TableVersion(**json.loads(self._note(number).read_text()))
            if number
            else TableVersion()
        )

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search from the last one seen. Versions are contiguous."""
        number, step = self._newest_seen, 1
        while self._note(number + step).exists():
            number, step = number + step, 2 * step
        while step := step // 2:
            if self._note(number + step).exists():
                number += step
        self._newest_seen = number
        return number

    def exists(self) -> bool:
        return self._newest_number() > 0

    def read(
        self, dates: Collection[date] | None = None, version: TableVersion | None = None
    ) -> DataFrame:
        """Read a snapshot, optionally filtered to ``dates``. Later writes do not affect the returned DataFrame."""
        version = version or self.version()
        if dates is None:
            return self.read_folders(version, version.folders)
        df = self.read_folders(version, version.folders_of(self.layout.periods(dates)))
        return (
            df
            if self.layout.folder_per == "day"
            else df.filter(self.layout.falls_on(dates))
        )

    def read_partitioned(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the table with its ``folder_date`` partition column, so filters can prune partitions.

        If ``months`` is given, other months' directories are not listed. An unpartitioned table is read
        in full, without the extra column.
        """
        version = self.version()
        is_partitioned = bool(self.layout.date_column)
        return self.read_folders(
            version,
            version.folders_in_months(months if is_partitioned else None),
            is_partitioned,
        )

    def read_folders(
        self, version: TableVersion, folders: Collection[str], partitioned: bool = False
    ) -> DataFrame:
        """Read the given directories of a version, using that version's full schema."""
        if not version.number:
            raise MissingTableError(
                f"Table {self.path.name} has not been built at {self.path}."
            )
        return union_by_name(
            self._scan(
                schema,
                tuple(folder for folder in schema_folders if folder in folders),
                partitioned,
            )
            for schema, schema_folders in version.folders_by_schema.items()
        )

    def changed_periods(
        self, from_version: TableVersion, to_version: TableVersion
    ) -> set[date]:
        """Return the partition dates whose rows were added, replaced or removed between two versions."""
        return {
            _parse_partition_date(folder)
            for folder in from_version.folders ^ to_version.folders
        } - {None}

    def rewritten_periods(
        self, from_version: TableVersion, to_version: TableVersion
    ) -> set[date]:
        """Return the subset of ``changed_periods`` whose changes were not append-only."""
        return {
            _parse_partition_date(folder)
            for folder in from_version.folders - to_version.folders
        } - {None}

    def replace(
        self, rows: DataFrame, *, gathered: bool = False, **metadata: Any
    ) -> None:
        """Overwrite the whole table with ``rows``. For ``gathered``, see ``PartitionLayout.write``."""
        self._write(rows, self.version(), metadata, keep=None, gathered=gathered)

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        """Append ``rows``, creating the table if needed. New columns are added to the schema."""
        current_version = self.version()
        self._write(rows, current_version, metadata, keep=current_version.folders)

    def replace_dates(
        self,
        rows: DataFrame,
        dates: Collection[date],
        *,
        gathered: bool = False,
        **metadata: Any,
    ) -> None:
        """Delete the existing rows for ``dates`` and insert ``rows``, which may have any date, in one commit.

        Partitions that cover none of ``dates`` are neither read nor rewritten.
        """
        current_version = self.version()
        affected_folders = current_version.folders_of(self.layout.periods(dates))
        if affected_folders and self.layout.folder_per == "month":
            retained_df = self.read_folders(current_version, affected_folders).filter(
                ~self.layout.falls_on(dates)
            )
            rows = union_by_name([rows, retained_df])
        self._write(
            rows,
            current_version,
            metadata,
            keep=current_version.folders - affected_folders,
            gathered=gathered,
        )

    def publish(self, version: TableVersion) -> None:
        """Commit a version by writing its manifest, the single step that makes its rows visible to readers."""
        self._note(version.number).write_new_text(json.dumps(asdict(version), indent=1))

    def unused_folders(self, versions_kept: int = 2) -> list[str]:
        """Return paths not referenced by the latest ``versions_kept`` versions, for a retention job to expire.

        Call this only when no write is in progress and all downstream tables are up to date.
        """
        latest_number = self.version().number
        retained_versions = [
            self.version(number)
            for number in range(
                max(latest_number - versions_kept, 0) + 1, latest_number + 1
            )
        ]
        referenced_folders = {
            folder for version in retained_versions for folder in version.folders
        }
        write_folders = [
            name for name in self.path.names() if name.startswith("write-")
        ]
        all_folders = [
            folder for name in write_folders for folder in self._folders_in(name)
        ]
        return [
            str(self.path / folder)
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _write(
        self,
        rows: DataFrame,
        current_version: TableVersion,
        metadata: dict,
        keep: set[str] | None,
        gathered: bool = False,
    ) -> None:
        write_folder = f"write-{uuid.uuid4().hex}"
        self.layout.write(rows, str(self.path / write_folder), gathered)
        previous_folders = {} if keep is None else current_version.folders_by_schema
        folders = {
            schema: sorted(keep.intersection(schema_folders))
            for schema, schema_folders in previous_folders.items()
        }
        schema = rows.schema.toNullable().toDDL()
        new_folders = self._folders_in(write_folder)
        folders.setdefault(schema, []).extend(new_folders)
        ranges = {
            folder: stats
            for folder, stats in current_version.noted_ranges.items()
            if folder in (keep or ())
        }
        counts = {
            folder: stats
            for folder, stats in current_version.noted_counts.items()
            if folder in (keep or ())
        }
        for folder, date_counts in self._count_dates(schema, new_folders).items():
            ranges[folder] = self._ranges(date_counts)
            counts[folder] = {
                str(day): list(count) for day, count in sorted(date_counts.items())
            }
        self.publish(
            TableVersion(
                current_version.number + 1,
                folders,
                current_version.notes | metadata,
                ranges,
                counts,
            )
        )

    def _count_dates(
        self, schema: str, folders: list[str]
    ) -> dict[str, dict[date, DateCount]]:
        """Count rows per date of ``noted_column`` in each directory of a single write.

        Only hourly counts are collected to the driver, so the result is bounded by the date range, not the row count.
        """
        if not (self.layout.noted_column and folders):
            return {}
        df = self._scan(schema, tuple(folders), partitioned=True)
        time_column = self.layout.noted_column
        hourly_counts_df = df.groupBy(
            FOLDER_DATE, date_of(time_column).alias("day"), hour(time_column)
        ).count()
        counts_by_period = defaultdict(dict)
        for period, day, _, count in hourly_counts_df.collect():
            if day is not None:
                acc = counts_by_period[period].get(day, DateCount(0, 0))
                counts_by_period[period][day] = DateCount(
                    acc.rows + count, max(acc.busiest_hour, count)
                )
        return {
            folder: counts_by_period[_parse_partition_date(folder)]
            for folder in folders
        }

    @staticmethod
    def _ranges(dates: Collection[date]) -> list[list[str]]:
        return [[str(start), str(end)] for start, end in date_ranges(dates)]

    def _folders_in(self, write_folder: str) -> list[str]:
        if not self.layout.date_column:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in (self.path / write_folder).names()
            if name.startswith(FOLDER_DATE)
        ]

    def _scan(
        self, schema: str, folders: tuple[str, ...], partitioned: bool
    ) -> DataFrame:
        reader = self.spark.read
        if partitioned:
            # Partition discovery must ignore the write-* directories between the table root and the date partitions.
            schema = f"{schema}, {FOLDER_DATE} DATE"
            reader = reader.options(
                basePath=str(self.path), ignoreInvalidPartitionPaths=True
            )
        if not folders:
            return literal_table(self.spark, [], schema)
        return reader.schema(schema).parquet(
            *[str(self.path / folder) for folder in folders]
        )

    def _note(self, number: int) -> SharedPath:
        return self._versions / f"{number:09d}.json"
