"""Versioned outputs that can be rewritten or resumed without exposing partial writes to readers.

Each write goes to a new numbered subdirectory and is committed by its ``_SUCCESS`` marker. A ``part``
appends to earlier versions, a ``since<n>`` version supersedes those from number n onward, and a
``whole`` version supersedes them all. Nothing is overwritten or deleted, so an interrupted job
leaves the last committed state readable. Each output supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stillroom.functions.sql import literal
from stillroom.sources import files
from stillroom.sources.records import READ_OPTIONS, WRITE_OPTIONS
from stillroom.sources.tables import create_empty_df

# Use point lookups for up to this many keys; above that, use a min/max range filter.
MAX_SINGLE_KEYS = 500

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class _Version(NamedTuple):
    number: int
    kind: str
    folder: str

    @property
    def first(self) -> int:
        """The lowest version number whose rows this version contains."""
        if self.kind.startswith("since"):
            return int(self.kind.removeprefix("since"))
        return 0 if self.kind == "whole" else self.number


def _select_live_versions(
    versions_desc: Iterable[_Version],
    before: int | None = None,
    is_committed: Callable[[_Version], bool] = lambda version: True,
) -> Iterator[_Version]:
    """Yield the versions in the current snapshot, or in the snapshot preceding version ``before``."""
    for version in versions_desc:
        if (before is None or version.number < before) and is_committed(version):
            yield version
            if (before := version.first) == 0:
                return


def _list_live_versions(
    spark: SparkSession, path: str, before: int | None = None
) -> Iterator[_Version]:
    def parse_version(version_dir: str) -> _Version:
        version_no, kind, _ = version_dir.rpartition("/v")[2].split("-")
        return _Version(int(version_no), kind, version_dir)

    versions = map(
        parse_version, files.matches_descending(spark, f"{path}/v[0-9]*-*-*")
    )
    return _select_live_versions(
        versions,
        before,
        lambda version: files.exists(spark, f"{version.folder}/{_SUCCESS_MARKER}"),
    )


def _next_version_number(versions: Iterable[_Version]) -> int:
    return next((version.number + 1 for version in versions), 0)


def _new_version_path(path: str, version_no: int, kind: str) -> str:
    return f"{path}/v{version_no:08d}-{kind}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version, or None if there is none."""
    return next((version.folder for version in _list_live_versions(spark, path)), None)


def resolve(spark: SparkSession, path: str) -> str:
    """Return the latest version directory under ``path``, or ``path`` itself if it has no versions."""
    return current_version(spark, path) or str(path)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a directory to write to, and commit it as the current version if the block succeeds."""
    version_dir = _new_version_path(
        path, _next_version_number(_list_live_versions(spark, path)), "whole"
    )
    yield version_dir
    files.write_bytes(spark, f"{version_dir}/{_SUCCESS_MARKER}", b"")


@dataclass
class VersionedTable:
    """A table that supports full replacement and incremental appends (parts).

    ``merge`` combines rows from multiple parts, for example by keeping the latest row per key or
    summing counts. This lets an upsert write only the changed rows. To keep reads cheap, tiered
    compaction merges every ``max_parts`` parts into one, then every ``max_parts`` of those, and so
    on, so each row is rewritten a logarithmic number of times.

    If ``key`` is set, files are sorted by it, and ``touched_by`` skips Parquet pages that cannot
    contain any of the requested keys.
    """

    spark: SparkSession
    path: str
    schema: str | StructType | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    file_format: str = "parquet"
    max_parts: int = 16
    key: str | None = None
    _remembered: list[_Version] | None = field(default=None, init=False)

    def owned(self) -> VersionedTable:
        """Cache the version listing and update it on each write, for a sole writer such as a stream."""
        self._remembered = list(_list_live_versions(self.spark, self.path))
        return self

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding version ``before``. Empty if never written."""
        return self._read(list(self._versions(before)))

    def touched_by(self, batch_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows whose key appears in ``batch_df``. A small batch scans little of the table."""

        def filter_by_batch_keys(rows: DataFrame) -> DataFrame:
            keys_df = batch_df.select(self.key).distinct()
            key_col = F.col(self.key)
            key_values = [row[0] for row in keys_df.take(MAX_SINGLE_KEYS + 1)]
            if len(key_values) > MAX_SINGLE_KEYS:
                rows = rows.filter(
                    key_col.between(
                        *keys_df.agg(F.min(key_col), F.max(key_col)).first()
                    )
                )
            else:
                # Use equality predicates because Parquet would treat an IN list as a min/max range.
                predicates = (f"{self.key} = {literal(value)}" for value in key_values)
                rows = rows.filter(" OR ".join(predicates) or "false")
            return rows.join(keys_df, self.key, "left_semi")

        return self._read(list(self._versions(before)), filter_by_batch_keys)

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] | None = None
    ) -> VersionedTable:
        """Replace the table's contents with ``rows``."""
        self._write(rows, _next_version_number(self._versions()), "whole", partition_by)
        return self

    def append(self, rows: DataFrame, version_no: int | None = None) -> VersionedTable:
        """Append a part, whose rows must already be merged. No-op if ``version_no`` is already stored."""
        next_version_no = _next_version_number(self._versions())
        version_no = next_version_no if version_no is None else version_no
        if version_no >= next_version_no:
            self._write(rows, version_no, "part")
            if self.merge:
                self._compact(version_no)
        return self

    def _compact(self, version_no: int) -> None:
        span = 1
        while (version_no + 1) % (span * self.max_parts) == 0:
            span *= self.max_parts
        versions_to_compact = [
            version
            for version in self._versions()
            if version.number > version_no - span
        ]
        if len(versions_to_compact) > 1:
            first_no = versions_to_compact[-1].first
            self._write(
                self._read(versions_to_compact),
                version_no,
                f"since{first_no}" if first_no else "whole",
            )

    def _versions(self, before: int | None = None) -> Iterator[_Version]:
        cached_versions = self._remembered
        if cached_versions is not None and (
            before is None or before >= _next_version_number(cached_versions)
        ):
            return iter(cached_versions)
        return _list_live_versions(self.spark, self.path, before)

    def _read(
        self,
        versions: list[_Version],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been stored at {self.path}")
            return create_empty_df(self.spark, self.schema)
        rows = filter_rows(self._load([version.folder for version in versions]))
        return self.merge(rows) if self.merge and len(versions) > 1 else rows

    def _write(
        self,
        rows: DataFrame,
        version_no: int,
        kind: str,
        partition_by: Sequence[str] | None = None,
    ) -> None:
        self.schema = self.schema or rows.schema
        options = {**_SUCCESS_MARKER_OPTIONS, **WRITE_OPTIONS.get(self.file_format, {})}
        if self.key:
            rows = rows if kind == "part" else rows.repartitionByRange(self.key)
            rows = rows.sortWithinPartitions(self.key)
            options = options | _SMALL_PAGE_OPTIONS
        version = _Version(
            version_no, kind, _new_version_path(self.path, version_no, kind)
        )
        self._save(rows, version.folder, partitionBy=partition_by, **options)
        if self._remembered is not None:
            self._remembered = list(_select_live_versions([version, *self._remembered]))

    def _load(self, version_dirs: Sequence[str]) -> DataFrame:
        options = READ_OPTIONS.get(self.file_format, {})
        return self.spark.read.load(
            list(version_dirs), self.file_format, self.schema, **options
        )

    def _save(self, rows: DataFrame, version_dir: str, **options: object) -> None:
        rows.write.save(version_dir, self.file_format, **options)


def store(
    rows: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Replace a versioned Parquet table's contents with ``rows`` and read the result back."""
    return VersionedTable(rows.sparkSession, path).replace(rows, partition_by).read()
