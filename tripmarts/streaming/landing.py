"""Read the landing folder as a stream and start jobs on it.

Each table commits the names of ingested deliveries atomically with their rows. This metadata, rather than
the stream's checkpoint, guarantees exactly-once ingestion, even after a replayed batch, a lost checkpoint
or a batch load of the same folder.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmarts.plans.refresh import Transform
from tripmarts.plans.warehouse import Warehouse
from tripmarts.schema import RAW_SCHEMA
from tripmarts.sources.deliveries import align_deliveries
from tripmarts.sources.files import SharedPath
from tripmarts.sources.tables import Table

Batch = Sequence[SharedPath]


@dataclass(frozen=True)
class LandingZone:
    """A folder in which each ``*.parquet`` delivery arrives atomically.

    Without ``poll_every`` (such as "1 minute"), a job processes the available deliveries and then stops.
    ``files_per_batch`` never splits a delivery: it is ingested in full in the batch containing its first file.
    """

    folder: str
    files_per_batch: int | None = None
    poll_every: str | None = None

    def start(
        self, warehouse: Warehouse, name: str, process_batch: Callable[[Batch], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's deliveries to ``process_batch``, which must be idempotent per delivery.

        The stream is declared with the raw table's schema. Because a Parquet stream supports only one
        schema, it supplies just the file paths; each delivery is then read with its own schema
        and aligned to the raw schema. The checkpoint is stored in the warehouse under ``name``.
        """
        spark = warehouse.spark
        # With the default maxFileAge, Spark skips files more than a week older than the newest one.
        reader = spark.readStream.schema(RAW_SCHEMA).option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        return (
            reader.parquet(f"{self.folder}/*.parquet")
            .select("_metadata.file_path")
            .writeStream.foreachBatch(
                lambda paths_df, _: process_batch(self._deliveries_of(spark, paths_df))
            )
            .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )

    def _deliveries_of(self, spark: SparkSession, paths_df: DataFrame) -> Batch:
        folder = SharedPath(spark, self.folder)
        names = {
            folder.entry_leading_to(unquote(row.file_path))
            for row in paths_df.distinct().collect()
        }
        return [folder / name for name in sorted(names) if name[0] not in "._"]


def get_ingested_deliveries(table: Table) -> set[str]:
    """Return the names of the deliveries that a streaming job has ingested into the table."""
    return set(table.version().notes.get("taken", []))


def read_new_rows(
    table: Table, batch: Batch
) -> tuple[DataFrame | None, dict[str, Any]]:
    """Return the batch's raw rows not yet ingested (``None`` if no write is needed) and their commit metadata."""
    ingested = get_ingested_deliveries(table)
    pending = [delivery for delivery in batch if delivery.name not in ingested]
    raw_df = (
        align_deliveries(table.spark, pending)
        if pending or not table.exists()
        else None
    )
    return raw_df, {"taken": sorted(ingested | {delivery.name for delivery in pending})}


def append_idempotent(
    table: Table, batch: Batch, transform: Transform, **extra_metadata: Any
) -> None:
    """Transform and append the batch's raw rows, skipping deliveries already ingested into the table."""
    raw_df, commit_metadata = read_new_rows(table, batch)
    if raw_df is not None:
        table.append(transform(raw_df), **commit_metadata, **extra_metadata)


def append_to_state(
    table: Table,
    batch: Batch,
    transform: Transform,
    deduplicate: Transform,
    **metadata: Any,
) -> None:
    """Run ``append_idempotent`` on a state table, keeping duplicate rows; readers deduplicate the dates they need.

    A date partition is deduplicated and compacted only once it is fragmented across many batches.
    """
    append_idempotent(table, batch, transform, **metadata)
    if fragmented_dates := table.version().crowded_periods:
        fragmented_df = table.read(fragmented_dates)
        table.replace_dates(
            deduplicate(fragmented_df).select(*fragmented_df.columns), fragmented_dates
        )
