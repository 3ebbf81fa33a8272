"""Shard and index file formats for the token store, accessed through Arrow file systems.

A *shard* is a flat array of little-endian token ids, so a data loader can memory-map it. An *index*
contains an 8-byte length header, a serialized minimal perfect hash function of that length, and one
fixed-size record per key in hash order. Each record points to the key's contiguous run of documents
and includes a fingerprint used to reject keys that are not in the index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stillroom.llm.perfect_hash import PerfectHash, splitmix64
from stillroom.sources.arrow_files import open_input_file, published

# Offset and length are measured in tokens. A multi-document run may span consecutive shards.
_RUN_FIELDS = ("shard", "offset", "length", "n_docs")
RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *((name, "<i8") for name in _RUN_FIELDS)]
)

_HEADER_BYTES = 8
_FINGERPRINT_SEED, _BUCKET_SEED = -2, -3


def shard_path(folder: str, shard: int) -> str:
    """Return the path of a shard file."""
    return f"{folder}/shards/{shard:06d}.ids"


def index_path(folder: str, bucket: int) -> str:
    """Return the path of a bucket's index file."""
    return f"{folder}/index/{bucket:06d}.mph"


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each key to its index bucket."""
    return (splitmix64(keys, _BUCKET_SEED) % np.uint64(n_buckets)).astype(np.int32)


def write_index(path: str, entries: pa.Table) -> None:
    """Write an index file from entries containing a unique ``doc_id`` and its run fields."""
    keys = entries["doc_id"].to_numpy()
    hash_fn = PerfectHash.build(keys)
    records = np.zeros(len(keys), RECORD_DTYPE)
    positions = hash_fn(keys)
    records["fingerprint"][positions] = splitmix64(keys, _FINGERPRINT_SEED)
    for name in RECORD_DTYPE.names[1:]:
        records[name][positions] = entries[name].to_numpy()
    serialized = hash_fn.to_bytes()
    with published(path) as stream:
        stream.write(
            len(serialized).to_bytes(_HEADER_BYTES, "little")
            + serialized
            + records.tobytes()
        )


class Index:
    """Reader for an index file. Only the hash function is held in memory."""

    def __init__(self, path: str):
        self._path = path
        with open_input_file(path) as source:
            hash_fn_size = int.from_bytes(source.read(_HEADER_BYTES), "little")
            self._function = PerfectHash.from_bytes(source.read(hash_fn_size))
        self._records_at = _HEADER_BYTES + hash_fn_size

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys with a single read and return the matching keys and their records.

        Fingerprints are as wide as keys and never collide, so there are no false positives.
        """
        positions = self._function(keys)
        keys = keys[positions >= 0]
        positions = positions[positions >= 0]
        if not len(keys):
            return keys, np.zeros(0, RECORD_DTYPE)
        start = int(positions.min())
        n_records = int(np.ptp(positions)) + 1
        with open_input_file(self._path) as source:
            source.seek(self._records_at + start * RECORD_DTYPE.itemsize)
            records = np.frombuffer(
                source.read(n_records * RECORD_DTYPE.itemsize), RECORD_DTYPE
            )
        records = records[positions - start]
        is_match = records["fingerprint"] == splitmix64(keys, _FINGERPRINT_SEED)
        return keys[is_match], records[is_match]
