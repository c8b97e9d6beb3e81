"""Paths on any file system the session is configured for: local, HDFS or an object store.

This module handles only paths and small metadata files. Data is always read and written by Spark.
"""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, resolved through the Hadoop FileSystem API like Spark's own reads and writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def entry_leading_to(self, descendant: str) -> str:
        """Return the name of the direct child that is or contains ``descendant``."""
        depth = self._file_system.makeQualified(self._path).depth()
        return descendant.split("/")[
            depth - SharedPath(self.spark, descendant)._path.depth()
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def stamps(self) -> dict[str, str]:
        """Return a ``size@mtime`` fingerprint for this file or each entry in this directory, keyed by name."""
        return {
            entry.getPath().getName(): f"{entry.getLen()}@{entry.getModificationTime()}"
            for entry in self._entries()
        }

    def _entries(self):
        if not self.exists():
            raise FileNotFoundError(f"{self} does not exist.")
        return self._file_system.listStatus(self._path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(f"{self} already exists.")
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def rename(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists.")
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}.")

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_data_file(self) -> SharedPath | None:
        """Return this file, or the first file under this directory that Spark does not treat as hidden."""
        if self.exists() and self._file_system.getFileStatus(self._path).isFile():
            return self
        candidates = (
            (self / name).first_data_file()
            for name in self.names()
            if name[0] not in "._"
        )
        return next(filter(None, candidates), None)

    def parquet_columns(self) -> dict[str, str]:
        """Return each column's declaration from the Parquet footer, such as 'required int32 day (DATE)'."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path, self._file_system.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            columns = reader.getFileMetaData().getSchema().getFields()
            return {column.getName(): column.toString() for column in columns}

    def write_new_text(self, text: str) -> None:
        """Create this file by writing a temporary file and renaming it, so readers never see a partial write."""
        temp_path = SharedPath(self.spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        with closing(self._file_system.create(temp_path._path, False)) as stream:
            stream.write(text.encode())
        temp_path.rename(self)
