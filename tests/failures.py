"""Fault injection helpers for crash recovery tests."""

from contextlib import contextmanager
from unittest.mock import patch

from tripmarts.sources.tables import Table, TableVersion


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def killed_before_publishing(table_name: str, version: int):
    """Raise ``SimulatedCrash`` after the given table version is written but before it is published."""
    original_publish = Table.publish

    def publish_or_crash(table: Table, staged_version: TableVersion) -> None:
        if (table.path.name, staged_version.number) == (table_name, version):
            raise SimulatedCrash(table_name)
        original_publish(table, staged_version)

    with patch.object(Table, "publish", publish_or_crash):
        yield
