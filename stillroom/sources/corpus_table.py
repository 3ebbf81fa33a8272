"""Store the validated corpus as a Spark table bucketed and sorted by ``review_id``.

Bucketing co-locates all rows for an id, so deduplicating and joining teacher outputs do not shuffle
the text. The files are the source of truth: each session registers them in its catalog on read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.sql import literal
from stillroom.sources import files
from stillroom.sources.stored import VersionedTable
from stillroom.sources.tables import SCHEMAS

SCHEMA = f"{SCHEMAS['reviews']}, status string, copies bigint, delivery string"


@dataclass
class CorpusTable(VersionedTable):
    """A versioned table partitioned by split. The first write fixes the bucket count.

    The count is ``n_buckets``, defaulting to the session's number of shuffle partitions.
    """

    schema: str = SCHEMA
    n_buckets: int | None = None

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> CorpusTable:
        """Open the corpus at ``path``, raising ``FileNotFoundError`` if none has been written."""
        if not files.exists(spark, f"{path}/_layout.json"):
            raise FileNotFoundError(f"no corpus has been stored at {path}")
        return cls(spark, path)

    def _bucket_count(self) -> int:
        layout_path = f"{self.path}/_layout.json"
        if not files.exists(self.spark, layout_path):
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            files.write_json(
                self.spark,
                layout_path,
                {"n_buckets": self.n_buckets or shuffle_partitions},
            )
        return files.read_json(self.spark, layout_path)["n_buckets"]

    def _save(self, rows: DataFrame, version_dir: str, **options: object) -> None:
        n_buckets = self._bucket_count()
        table_name = f"stillroom_writing_{uuid.uuid4().hex}"
        writer = rows.repartition(n_buckets, "review_id").write.partitionBy("split")
        bucketed_writer = writer.bucketBy(n_buckets, "review_id").sortBy("review_id")
        bucketed_writer.saveAsTable(
            table_name,
            "parquet",
            path=files.qualify_path(self.spark, version_dir),
            **options,
        )
        # The table is external, so dropping it does not delete its files.
        self.spark.sql(f"DROP TABLE {table_name}")

    def _load(self, version_dirs: Sequence[str]) -> DataFrame:
        spark = self.spark
        oldest_dir = files.qualify_path(self.spark, version_dirs[-1])
        table_name = (
            f"stillroom_corpus_{hashlib.sha256(oldest_dir.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}, part string) USING parquet
            PARTITIONED BY (part, split) CLUSTERED BY (review_id) SORTED BY (review_id)
            INTO {self._bucket_count()} BUCKETS LOCATION {literal(oldest_dir)}"""
        )
        part_literals = {
            version_dir: literal(version_dir.rpartition("/")[2])
            for version_dir in version_dirs
        }
        partition_specs = [
            f"PARTITION (part = {part}, split = {literal(split_dir.rpartition('=')[2])}) "
            f"LOCATION {literal(split_dir)}"
            for version_dir, part in part_literals.items()
            for split_dir in files.matches_descending(spark, f"{version_dir}/split=*")
        ]
        if partition_specs:
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        return (
            spark.table(table_name)
            .filter(f"part IN ({', '.join(part_literals.values())})")
            .drop("part")
        )
