"""An append-only table with optimistic concurrency control, coordinated only through its directory.

A writer commits by renaming a hidden staging directory to ``commit_no=<next number>``. Readers
never see a partial commit, only one writer can claim a number, and a failed writer holds no lock.
A writer that loses the race retries with the next number, first recomputing its rows if the
intervening commits touch the same keys. This requires a file system with atomic directory renames,
such as HDFS, a POSIX mount or ADLS; S3 does not provide them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stillroom.sources import files
from stillroom.sources.tables import create_empty_df

MAX_ATTEMPTS = 200


class CommitConflict(RuntimeError):
    """Raised when concurrent writers preempt every commit attempt. No rows were committed."""


@dataclass(frozen=True)
class CommitLog:
    """A log of commits with one ``schema``, numbered from 0. Commits conflict if they share a ``key``."""

    spark: SparkSession
    path: str
    schema: str
    key: str

    def head(self) -> int:
        """Return the number of commits so far."""
        commit_dirs = files.matches_descending(self.spark, f"{self.path}/commit_no=*")
        return next(
            (int(commit_dir.rpartition("=")[2]) + 1 for commit_dir in commit_dirs), 0
        )

    def read(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Read the rows of commits in ``[start, stop)``, by default all, with their ``commit_no``."""
        stop = self.head() if stop is None else stop
        schema = f"{self.schema}, commit_no bigint"
        if start >= stop:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, range(start, stop)))

    def commit(self, build_rows: Callable[[DataFrame], DataFrame]) -> int | None:
        """Append the rows that ``build_rows`` derives from the table, and return the commit number.

        Returns None without committing if there are no rows.
        """
        staging_dir, commit_no = None, self.head()
        for _ in range(MAX_ATTEMPTS):
            if staging_dir is None:
                staging_dir = f"{self.path}/_pending-{uuid.uuid4().hex}"
                build_rows(self.read(stop=commit_no)).write.parquet(staging_dir)
                if self._written(staging_dir).isEmpty():
                    files.delete_unpublished_dir(self.spark, staging_dir)
                    return None
            staging_dir = files.claim(self.spark, staging_dir, self._folder(commit_no))
            if staging_dir == self._folder(commit_no):
                return commit_no
            attempted_no, commit_no = commit_no, self.head()
            if (
                not self.read(attempted_no, commit_no)
                .join(self._written(staging_dir), self.key, "semi")
                .isEmpty()
            ):
                files.delete_unpublished_dir(self.spark, staging_dir)
                staging_dir = None
        raise CommitConflict(
            f"gave up committing to {self.path} after {MAX_ATTEMPTS} attempts"
        )

    def _folder(self, commit_no: int) -> str:
        return f"{self.path}/commit_no={commit_no:010d}"

    def _written(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{staging_dir}/*.parquet")
