"""Versioned result tables that support overwrites and upserts without deleting files.

Every write goes to a new version folder and becomes visible once Spark writes its ``_SUCCESS``
marker. A failed or retried run therefore never exposes partial results or duplicate rows, and a
job can read the table that it is about to update.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapwise.functions.sql import derive, comma_separated
from gapwise.plans.cluster import run_concurrently
from gapwise.sources.folders import Folder

# Compact upserts into a full snapshot when a reader would have to merge more versions than this.
MAX_LIVE_VERSIONS = 16

_VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-(full|changes)-\w+")
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Version(NamedTuple):
    number: int
    path: str


class StoredTable:
    """A versioned, single-writer table stored in a folder. Upserts require a ``key``.

    Filters on the ``partition_by`` column prune partitions. A key must include that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._key = tuple(key)
        self._schema = schema
        self._format = file_format
        self._options = dict(options or {})
        self._partition_by = partition_by

    def versions(self, before: int | None = None) -> list[Version]:
        """Return the table's live versions, newest first. Older versions can safely be expired."""
        live_versions = []
        for name in reversed(self._folder.names()):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            in_range = match and (before is None or int(match[1]) < before)
            if in_range and self._folder.holds(f"{name}/_SUCCESS"):
                live_versions.append(
                    Version(int(match[1]), f"{self._folder.path}/{name}")
                )
                if match[2] == "full":
                    break
        return live_versions

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        live_versions = self.versions(before)
        rows = self._load(live_versions)
        if len(live_versions) > 1:
            rows = self._latest_per_key(rows)
        if "_version" in rows.columns:
            rows = rows.where("NOT _removed").drop("_version", "_removed")
        return rows

    def last_changes(self) -> DataFrame:
        """Return the latest upsert's rows, including tombstones but not insert-only rows."""
        latest = self.versions()[:1]
        rows = self._load(latest).where(f"_version = {latest[0].number}")
        return rows.drop("_version", "_removed")

    def replace(self, rows: DataFrame) -> "StoredTable":
        """Overwrite the table's contents with ``rows``."""
        number = _next_version_number(self.versions())
        self._write(
            _add_version_columns(rows, number, "false") if self._key else rows,
            number,
            "full",
        )
        return self

    def has_reached(self, number: int) -> bool:
        """Return whether version ``number`` or a later one has been committed."""
        return number < _next_version_number(self.versions())

    def upsert(
        self,
        rows: DataFrame,
        number: int | None = None,
        remove_if: str = "false",
        insert_only_if: str = "false",
    ) -> None:
        """Upsert ``rows``, replacing all stored rows that have a matching key.

        ``number`` is an increasing batch or load ID. An already committed ID is a no-op, so retries
        are idempotent. Rows matching the SQL predicate ``remove_if`` delete their key, and rows
        matching ``insert_only_if`` never overwrite a stored row.
        """
        if not self._key:
            raise ValueError(
                f"the table in {self._folder.path} needs a key to take upserts"
            )
        live_versions = self.versions()
        number = _next_version_number(live_versions) if number is None else number
        if number < _next_version_number(live_versions):
            return
        changes = _add_version_columns(
            rows, f"if({insert_only_if}, -1 - {number}, {number})", remove_if
        )
        if len(live_versions) < MAX_LIVE_VERSIONS:
            self._write(changes, number, "changes")
        else:
            merged = _add_version_columns(self.read(), number - 1, "false").unionByName(
                changes
            )
            self._write(self._latest_per_key(merged), number, "full")

    def _load(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"nothing is stored in {self._folder.path}")
        paths = [version.path for version in versions]
        # Spark's partition discovery only works under a single root folder.
        load_paths = paths if self._partition_by else [paths]
        options = {"format": self._format, "schema": self._schema, **self._options}
        # Union by name because the partition column comes last, except in an empty version.
        return reduce(
            DataFrame.unionByName,
            map(partial(self._spark.read.load, **options), load_paths),
        )

    def _latest_per_key(self, rows: DataFrame) -> DataFrame:
        if not self._key:
            raise ValueError(
                f"the table in {self._folder.path} holds upserts: give its key"
            )
        is_latest = (
            f"_version = max(_version) OVER (PARTITION BY {comma_separated(self._key)})"
        )
        return derive(rows, _latest=is_latest).where("_latest").drop("_latest")

    def _write(self, rows: DataFrame, number: int, kind: str) -> None:
        path = f"{self._folder.path}/v{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        options = {
            "partitionBy": self._partition_by,
            **self._options,
            **_SUCCESS_MARKER_OPTIONS,
        }
        rows.write.save(path, self._format, **options)
        self._schema = rows.schema


def publish_tables(output: str, /, **tables: DataFrame) -> dict[str, StoredTable]:
    """Write the tables concurrently to ``<output>/<name>``, replacing earlier runs."""
    spark = next(iter(tables.values())).sparkSession
    stored = {name: StoredTable(spark, f"{output}/{name}") for name in tables}
    run_concurrently(
        spark, [partial(stored[name].replace, rows) for name, rows in tables.items()]
    )
    return stored


def build_upsert_schema(rows: DataFrame) -> StructType:
    """Return the storage schema for ``rows`` in a keyed table, including the version columns."""
    return _add_version_columns(rows, 0, "false").schema


def _next_version_number(live_versions: Sequence[Version]) -> int:
    return live_versions[0].number + 1 if live_versions else 0


def _add_version_columns(
    rows: DataFrame, precedence: int | str, remove_if: str
) -> DataFrame:
    return derive(rows, _version=f"bigint({precedence})", _removed=remove_if)
