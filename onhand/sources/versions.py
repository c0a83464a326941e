"""Tables that live on as numbered versions, with a record of which one is current.

Plain parquet has no ``MERGE``, and a folder must not be overwritten while it is read. So each change
writes a whole new version to a folder of its own. A version counts only once its record exists, which
is made after its data is complete: a failed write leaves the former version current, and older ones
stay readable.

``<root>/data/<folder>``    the rows of one version
``<root>/record/<number>``  a small file that names the version's folder
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.sources.sinks import hadoop_path

VERSION = "version"


class VersionConflict(RuntimeError):
    """Another writer recorded the next version first."""


class VersionedTable:
    """A table under ``root``, a folder that every executor reaches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def folders(self) -> dict[int, str]:
        """The data folder of every recorded version, oldest first."""
        fs, record = hadoop_path(self.spark, f"{self.root}/record")
        if not fs.exists(record):
            return {}
        found = {}
        for status in fs.listStatus(record):
            if status.getPath().getName().isdigit():
                stream = fs.open(status.getPath())
                try:
                    folder = bytes(stream.readAllBytes()).decode()
                finally:
                    stream.close()
                found[int(status.getPath().getName())] = f"{self.root}/data/{folder}"
        return dict(sorted(found.items()))

    def current(self) -> int | None:
        """The number of the newest version, None before the first."""
        return max(self.folders(), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of one version, by default the current one."""
        folders = self.folders()
        return self.spark.read.parquet(folders[max(folders) if version is None else version])

    def history(self) -> DataFrame:
        """The rows of all versions; ``version`` tells which one a row is from."""
        return self.spark.read.parquet(*self.folders().values())

    def write(self, rows: DataFrame) -> int:
        """Write ``rows`` as the next version, then make it current; returns its number.

        ``rows`` may be derived from the current version. If someone else recorded a version since
        this write began, :class:`VersionConflict` is raised and theirs stays current.
        """
        latest = self.current()
        number = 0 if latest is None else latest + 1
        folder = f"{number}-{uuid.uuid4().hex}"
        (rows.withColumn(VERSION, F.lit(number)).write.mode("errorifexists")
         .parquet(f"{self.root}/data/{folder}"))
        fs, record = hadoop_path(self.spark, f"{self.root}/record/{number}")
        # Written aside and renamed, so a record is never seen half written.
        _, aside = hadoop_path(self.spark, f"{self.root}/record/.{folder}")
        stream = fs.create(aside, False)
        try:
            stream.write(folder.encode())
        finally:
            stream.close()
        if fs.exists(record) or not fs.rename(aside, record):
            raise VersionConflict(f"version {number} of {self.root} was recorded by another writer")
        return number
