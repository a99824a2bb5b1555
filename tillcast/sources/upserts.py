"""Upserts on plain Parquet, for jobs that update a table incrementally."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.operators.dedup import keep_first
from tillcast.operators.lookup import KeyBloomFilter, KeySet
from tillcast.session import checkpoint
from tillcast.sources import files

VERSION_COLUMN = "version"
ROWS_PER_PAGE = 2000

# Compact a table once this many batches have accumulated and total at least this fraction of its base size. This
# bounds write amplification regardless of table size.
BATCHES_PER_SNAPSHOT = 100
SNAPSHOT_GROWTH_THRESHOLD = 0.25

# At or above this base size, a full read first builds a Bloom filter of the keys changed by later batches.
LARGE_BYTES = 8 << 20

_COMMIT_FILE = "_committed"
_FOLDER_PATTERN = re.compile(r"(changes|snapshot)-(\d+)")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as one folder of changed rows per batch version.

    Each batch writes only its changed rows and never modifies earlier folders; reads return the latest row
    per key. A folder is visible only once its commit marker exists, so an interrupted batch can be retried
    and a committed one is skipped. Concurrent writers are not supported.

    Files are sorted by one key column (the first by default) and use small pages, so Parquet statistics let
    selective key lookups skip most of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.sorted_by = sorted_by or keys[0]
        self._schema: StructType | None = None
        self._known_commits: set[str] = set()

    def versions(self) -> list[int]:
        """Return the committed versions whose change folders still exist, oldest first."""
        return [version for kind, version in self._committed() if kind == "changes"]

    def has(self, version: int) -> bool:
        """Return whether batch ``version`` has been committed."""
        return any(
            v == version or (kind == "snapshot" and v > version)
            for kind, v in self._committed()
        )

    def has_earlier(self, version: int) -> bool:
        """Return whether any batch before ``version`` has been committed."""
        return bool(self._folders(before=version))

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Commit ``rows`` as batch ``version``. Rows must be unique per key and versions must increase."""
        if self.has(version):
            return
        if any(v > version for v in self.versions()):
            raise ValueError(f"{self.path} already holds a batch later than {version}.")
        self._commit(
            rows.withColumn(VERSION_COLUMN, F.lit(version).cast("bigint")),
            _folder_name("changes", version),
        )
        if len(folders := self._folders(before=version)) > BATCHES_PER_SNAPSHOT:
            base_size, *delta_sizes = (
                files.path_fingerprint(self.spark, f"{self.path}/{folder}")[1]
                for folder in folders
            )
            if sum(delta_sizes) >= SNAPSHOT_GROWTH_THRESHOLD * base_size:
                self.compact()

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by batch ``version``."""
        return self._scan([_folder_name("changes", version)]).drop(VERSION_COLUMN)

    def read(
        self, *, before: int | None = None, matching: KeySet | None = None
    ) -> DataFrame | None:
        """Return the latest row per key, optionally ``before`` a given version, or None if nothing was committed.

        ``matching`` filters on some or all key columns, so pages that cannot contain those keys can be skipped.
        A full read of a large table shuffles only the rows that later batches may have replaced.
        """
        df = self.history(before=before, matching=matching)
        if df is None:
            return None
        (base, *deltas), changed_keys = self._folders(before), None
        if (
            deltas
            and matching is None
            and files.path_fingerprint(self.spark, f"{self.path}/{base}")[1]
            >= LARGE_BYTES
        ):
            changed_keys = KeyBloomFilter(
                self._scan(deltas, df.schema).select(F.xxhash64(*self.keys)), self.keys
            )
        return (self._latest(df, changed_keys) if deltas else df).drop(VERSION_COLUMN)

    def history(
        self, *, before: int | None = None, matching: KeySet | None = None
    ) -> DataFrame | None:
        """Return all stored rows with their ``version``. For insert-only tables, this is a read without a shuffle."""
        folders = self._folders(before)
        if not folders:
            return None
        df = self._scan(folders)
        if matching is None:
            return df
        return matching.members(
            df.filter(matching.cover(self.sorted_by))
            if self.sorted_by in matching.keys
            else df
        )

    def before_and_after(
        self, version: int, matching: KeySet
    ) -> tuple[DataFrame, DataFrame]:
        """Return the matching rows before and after batch ``version``, using a single table scan."""
        df = checkpoint(self.history(before=version + 1, matching=matching))
        return self._latest(df.filter(F.col(VERSION_COLUMN) < version)).drop(
            VERSION_COLUMN
        ), self._latest(df).drop(VERSION_COLUMN)

    def compact(self) -> None:
        """Compact all batches except the latest into a snapshot that subsequent reads start from.

        The latest batch is kept separate in case it is replayed. Folders older than the snapshot are no longer
        read and can be expired by the storage retention policy.
        """
        latest = max(self.versions(), default=0)
        if len(self._folders(before=latest)) > 1:
            self._commit(
                self._latest(self.history(before=latest)),
                _folder_name("snapshot", latest - 1),
            )

    def _latest(
        self, rows: DataFrame, changed_keys: KeyBloomFilter | None = None
    ) -> DataFrame:
        return keep_first(
            rows.withColumn("_age", -F.col(VERSION_COLUMN)),
            self.keys,
            "_age",
            repeats=changed_keys,
        ).drop("_age")

    def _commit(self, rows: DataFrame, folder: str) -> None:
        path = f"{self.path}/{folder}"
        writer = files.safe_overwrite_writer(
            rows.sortWithinPartitions(self.sorted_by), path
        )
        writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(path)
        files.write_text(self.spark, f"{path}/{_COMMIT_FILE}", "")
        self._schema = rows.schema

    def _is_committed(self, folder: str) -> bool:
        if folder not in self._known_commits and files.exists(
            self.spark, f"{self.path}/{folder}/{_COMMIT_FILE}"
        ):
            self._known_commits.add(folder)
        return folder in self._known_commits

    def _committed(self) -> list[tuple[str, int]]:
        matches = [
            _FOLDER_PATTERN.fullmatch(name)
            for name in files.list_names(self.spark, self.path)
        ]
        return [
            (match[1], int(match[2]))
            for match in matches
            if match and self._is_committed(match[0])
        ]

    def _folders(self, before: int | None) -> list[str]:
        """Return the latest snapshot folder and all subsequent change folders."""
        commits = [
            (kind, version)
            for kind, version in self._committed()
            if before is None or version < before
        ]
        base_version = max(
            (version for kind, version in commits if kind == "snapshot"), default=-1
        )
        return [
            _folder_name(*commit)
            for commit in commits
            if commit[1] > base_version or commit == ("snapshot", base_version)
        ]

    def _scan(self, folders: list[str], schema: StructType | None = None) -> DataFrame:
        schema = schema or self._schema
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])


def _folder_name(kind: str, version: int) -> str:
    return f"{kind}-{version:012d}"
