"""Token id store with raw shards sorted by key and constant-time lookup by document key.

Texts are shuffled once, by range partitioning on the key. Each task tokenizes its partition
directly into a shard and emits each document's location. Only these narrow entries are shuffled
again, into bounded-size buckets that each get a minimal perfect hash index. The store is published
only after all writes complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillroom.llm import token_files
from stillroom.llm.batches import lengths_to_offsets, iter_slices, slices_by_size
from stillroom.llm.frames import TEXT_OR_EMPTY
from stillroom.llm.tokenizer import DocumentTokenizer, ids_to_binary
from stillroom.sources import arrow_files, files, stored

KEYS_PER_INDEX = 250_000

_ENTRY_SCHEMA = "doc_id bigint, shard int, offset bigint, length int"
_RUN_SCHEMA = "doc_id bigint, shard bigint, offset bigint, length bigint, n_docs bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_MANIFEST_FILE = "manifest.json"
_IDS_PER_BATCH = 1 << 20

Batches = Iterator[pa.RecordBatch]


def _runs(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each distinct value of ``column`` with its rows. The batch must be sorted by it."""
    values, starts, counts = np.unique(
        batch[column], return_index=True, return_counts=True
    )
    yield from zip(values.tolist(), map(batch.slice, starts, counts))


def _with_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    def compute_buckets(keys: pa.Array) -> pa.Array:
        return pa.array(token_files.assign_buckets(keys.to_numpy(), n_buckets))

    return df.withColumn("bucket", F.arrow_udf(compute_buckets, "int")("doc_id"))


def _write_shard(
    folder: str, id_type: str, tokenize: DocumentTokenizer, batches: Batches
) -> Batches:
    """Tokenize a sorted partition into a shard file and yield each document's location."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with arrow_files.published(token_files.shard_path(folder, shard)) as stream:
        for batch in chain([first_batch], batches):
            for row_slice in iter_slices(batch["text"]):
                ids, offsets = tokenize(batch["text"][row_slice])
                stream.write(ids.astype(id_type))
                lengths = np.diff(offsets).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": np.full_like(lengths, shard),
                        "offset": tokens_written + offsets[:-1],
                        "length": lengths,
                    }
                )
                tokens_written += len(ids)


def _write_indexes(entries: DataFrame, folder: str, n_buckets: int) -> list[int]:
    """Write one index per non-empty bucket and return the ids of the empty buckets."""

    def write_bucket_index(bucket: pa.Table) -> pa.Table:
        token_files.write_index(
            token_files.index_path(folder, bucket["bucket"][0].as_py()), bucket
        )
        return bucket.select(["bucket"]).slice(0, 1)

    first_location = F.min(F.struct("shard", "offset")).alias("first")
    size_aggs = F.sum("length").alias("length"), F.count("*").alias("n_docs")
    runs = entries.dropna().groupBy("doc_id").agg(first_location, *size_aggs)
    runs = runs.select("doc_id", "first.*", "length", "n_docs")
    indexed_buckets = (
        _with_bucket(runs, n_buckets)
        .groupBy("bucket")
        .applyInArrow(write_bucket_index, "bucket int")
    )
    return sorted(
        set(range(n_buckets)) - {row.bucket for row in indexed_buckets.collect()}
    )


@dataclass(frozen=True)
class TokenStore:
    """A committed store version. ``shard_starts`` holds each shard's global token offset."""

    folder: str
    id_type: str
    shard_starts: list[int]
    n_buckets: int
    empty_buckets: list[int]
    _open_indexes: dict[int, token_files.Index] = field(
        default_factory=dict, compare=False
    )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer: DocumentTokenizer,
        n_shards: int | None = None,
        keys_per_index: int = KEYS_PER_INDEX,
    ) -> TokenStore:
        """Tokenize documents into a new version under ``path``, in ascending ``doc_id`` order.

        ``n_shards`` defaults to the number of shuffle partitions. Null or empty texts are stored as
        just the end-of-document token, and long texts are not truncated. Every row is stored: null
        ids sort first, and rows with the same id are contiguous and ordered by a hash of their
        text. Other columns are ignored. An empty table produces an empty store.
        """
        spark = docs.sparkSession
        id_type = "<u2" if tokenizer.n_ids <= 1 << 16 else "<u4"
        n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        keyed_docs = docs.selectExpr(
            "bigint(doc_id) AS doc_id", f"{TEXT_OR_EMPTY} AS text"
        )
        # The two extra sort keys let even a large group of duplicate rows be split across shards.
        keyed_docs = keyed_docs.selectExpr(
            "*", "xxhash64(text) AS digest", "spark_partition_id() AS origin"
        )
        sort_cols = ("doc_id", "digest", "origin")
        sorted_docs = keyed_docs.repartitionByRange(
            n_shards, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        with stored.new_version(spark, files.qualify_path(spark, path)) as folder:
            shard_entries = sorted_docs.mapInArrow(
                partial(_write_shard, folder, id_type, tokenizer), _ENTRY_SCHEMA
            )
            shard_entries.write.parquet(f"{folder}/entries")
            entries = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{folder}/entries")
            shard_totals = (
                entries.groupBy("shard").agg(F.sum("length"), F.count("*")).collect()
            )
            tokens_per_shard = np.zeros(n_shards, np.int64)
            for shard, n_tokens, _ in shard_totals:
                tokens_per_shard[shard] = n_tokens
            n_buckets = (
                1 + sum(n_keys for _, _, n_keys in shard_totals) // keys_per_index
            )
            manifest = {
                "id_type": id_type,
                "shard_starts": lengths_to_offsets(tokens_per_shard).tolist(),
                "n_buckets": n_buckets,
                "empty_buckets": _write_indexes(entries, folder, n_buckets),
            }
            files.write_json(spark, f"{folder}/{_MANIFEST_FILE}", manifest)
        return cls(folder, **manifest)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open the latest version under ``path``."""
        folder = files.qualify_path(spark, stored.resolve(spark, path))
        return cls(folder, **files.read_json(spark, f"{folder}/{_MANIFEST_FILE}"))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return the concatenated token ids of all documents with ``doc_id``, or None if absent.

        Reads one index record and one contiguous token range.
        """
        key = np.array([doc_id], np.int64)
        bucket = int(token_files.assign_buckets(key, self.n_buckets)[0])
        if bucket in self.empty_buckets:
            return None
        if bucket not in self._open_indexes:
            self._open_indexes[bucket] = self._index(bucket)
        for record in self._open_indexes[bucket].find(key)[1]:
            start = self.shard_starts[record["shard"]] + record["offset"]
            return np.concatenate(
                list(self._stretch(record["shard"], start, record["length"]))
            )
        return None

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up the ``doc_id`` values in the index and return each matching document once.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, and ``ids`` as
        little-endian unsigned 32-bit integers.
        """
        return self._documents(self._places(keys))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, including those with null ids, with the same schema as ``fetch``."""
        entries = self._entries(spark)
        return self._documents(
            self._places(entries).union(entries.filter("doc_id IS NULL"))
        )

    def _places(self, keys: DataFrame) -> DataFrame:
        lookup_keys = keys.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
        by_bucket = _with_bucket(lookup_keys, self.n_buckets).repartition("bucket")
        runs = files.stage_as_parquet(
            by_bucket.sortWithinPartitions("bucket").mapInArrow(self._find, _RUN_SCHEMA)
        )
        # Only the entries table has the per-document offsets within a multi-document run.
        multi_doc_entries = self._entries(keys.sparkSession).join(
            runs.filter("n_docs > 1"), "doc_id", "semi"
        )
        return runs.filter("n_docs = 1").drop("n_docs").union(multi_doc_entries)

    def _entries(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_ENTRY_SCHEMA).parquet(f"{self.folder}/entries")

    def _documents(self, locations: DataFrame) -> DataFrame:
        by_shard = locations.repartitionById(
            len(self.shard_starts) - 1, F.col("shard").cast("int")
        )
        return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
            self._load, _DOCUMENT_SCHEMA
        )

    def _stretch(self, shard: int, start: int, length: int) -> Iterator[np.ndarray]:
        while length:
            if read_length := min(length, self.shard_starts[shard + 1] - start):
                offset = start - self.shard_starts[shard]
                yield self._read(shard, np.array([offset]), np.array([read_length]))
            shard = shard + 1
            start = start + read_length
            length = length - read_length

    def _index(self, bucket: int) -> token_files.Index:
        return token_files.Index(token_files.index_path(self.folder, bucket))

    def _find(self, batches: Batches) -> Batches:
        for bucket, rows in (
            run for batch in batches for run in _runs(batch, "bucket")
        ):
            if bucket not in self.empty_buckets:
                keys, records = self._index(bucket).find(rows["doc_id"].to_numpy())
                locations = {
                    name: records[name].copy() for name in records.dtype.names[1:]
                }
                yield pa.record_batch({"doc_id": keys, **locations})

    def _load(self, batches: Batches) -> Batches:
        for shard, run in (run for batch in batches for run in _runs(batch, "shard")):
            for row_slice in slices_by_size(run["length"].to_numpy(), _IDS_PER_BATCH):
                offsets, lengths = (
                    run[name][row_slice].to_numpy() for name in ("offset", "length")
                )
                ids = self._read(shard, offsets, lengths)
                yield pa.record_batch(
                    {
                        "doc_id": run["doc_id"][row_slice],
                        "start": self.shard_starts[shard] + offsets,
                        "n_tokens": lengths.astype(np.int64),
                        "ids": ids_to_binary(ids, lengths_to_offsets(lengths)),
                    }
                )

    def _read(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read ranges of token ids from a shard, coalescing adjacent ranges into a single read."""
        ends = offsets + lengths
        itemsize = np.dtype(self.id_type).itemsize
        has_gap = offsets[1:] != ends[:-1]
        ranges = zip(
            offsets[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
        with arrow_files.open_input_file(
            token_files.shard_path(self.folder, shard)
        ) as source:
            buffers = [
                source.read_at((end - start) * itemsize, start * itemsize)
                for start, end in ranges
            ]
        ids = np.frombuffer(b"".join(buffers), self.id_type)
        if len(ids) != lengths.sum():
            raise OSError(
                f"shard {shard} of {self.folder} is shorter than its index says"
            )
        return ids
