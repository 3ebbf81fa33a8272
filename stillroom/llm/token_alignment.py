"""Align two tokenizers across a corpus and count token pairs with an external sort-merge.

Texts are aligned map-side. Every few megabytes, a task spills its pair-document records to shared
storage as sorted zstd runs, one per radix partition. Each partition's runs are merged level by
level in bounded groups (the ``lot`` column), until a single run holds each pair's count and each
A id's maximum. These totals are joined back to the merge groups to compute per-document sums.

A pair that occurs in every document takes one entry per run, and a merge reads at most ``fan_in``
runs, so task size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stillroom.llm import pair_runs
from stillroom.llm.batches import WorkerSingleton, release_memory, slices_by_size
from stillroom.llm.frames import TEXT_OR_EMPTY
from stillroom.llm.token_groups import (
    Aligner,
    load_byte_level_side,
    load_sentencepiece_side,
)
from stillroom.sources import files

SPILL_BYTES = 3 << 20
FAN_IN = 256

_STAT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SUM_COLUMNS = ("n_best", "count_sum")
_RUN_FIELDS = {
    **dict.fromkeys(("radix", "n_docs"), pa.int64()),
    **dict.fromkeys(("pairs", "counts", "docs", "times"), pa.binary()),
}
_DOCUMENT_FIELDS = {
    **dict.fromkeys(("doc_no", "doc_id", *_STAT_COLUMNS), pa.int64()),
    "groups": pa.string(),
}
# A row of the spill table is either a document or a run.
_SPILL_SCHEMA = pa.schema({"spill": pa.int64(), **_DOCUMENT_FIELDS, **_RUN_FIELDS})
_MERGED_SCHEMA = (
    "radix bigint, place bigint, pairs binary, counts binary, is_best binary"
)


def _build_aligner(definition: dict, model: bytes) -> Aligner:
    aligner = Aligner(load_byte_level_side(definition), load_sentencepiece_side(model))
    if max(len(aligner.a.spellings), len(aligner.b.spellings)) > 1 << pair_runs.ID_BITS:
        raise ValueError(f"token ids must fit into {pair_runs.ID_BITS} bits")
    return aligner


def load_tokenizers(
    spark: SparkSession, path_a: str, path_b: str
) -> WorkerSingleton[Aligner]:
    """Distribute a byte-level ``tokenizers`` file and a SentencePiece model to the executors."""
    contents = files.read_json(spark, path_a), files.read_bytes(spark, path_b)
    return WorkerSingleton(spark, _build_aligner, *contents)


def _align_and_spill(
    aligner: Aligner, docs: pa.RecordBatch, spill_id: int
) -> Iterator[pa.RecordBatch]:
    groups = aligner(docs["text"])
    n_docs = docs.num_rows
    columns = {
        "spill": np.full(n_docs, spill_id),
        "doc_no": np.arange(n_docs),
        "doc_id": docs["doc_id"],
        **groups.figures(),
        "groups": aligner.written(groups),
        **{name: pa.nulls(n_docs, dtype) for name, dtype in _RUN_FIELDS.items()},
    }
    yield pa.record_batch(columns, _SPILL_SCHEMA)
    del columns
    runs = pair_runs.build_spill_runs(*groups.links(), n_docs)
    yield pa.RecordBatch.from_pylist(
        [{"spill": spill_id, **run} for run in runs], _SPILL_SCHEMA
    )


def _spill_partition(
    tokenizers: WorkerSingleton[Aligner],
    spill_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    spill_ids = count(TaskContext.get().partitionId() << 32)
    min_row_size = 1 + (spill_bytes >> pair_runs.DOC_BITS)
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + min_row_size
        for row_slice in slices_by_size(sizes, spill_bytes):
            yield from _align_and_spill(
                tokenizers.get(), batch[row_slice], next(spill_ids)
            )
    release_memory()


def _merge_run_group(runs: pa.Table) -> pa.Table:
    group_key = {"radix": runs["radix"][0].as_py(), "place": runs["lot"][0].as_py()}
    return pa.Table.from_pylist([group_key | pair_runs.merge_runs(runs.to_pylist())])


def _compute_contributions(runs: pa.Table, totals: pa.Table) -> pa.Table:
    contributions = pair_runs.compute_doc_contributions(
        runs.to_pylist(), totals.to_pylist()[0]
    )
    schema = pa.schema(
        {"spill": pa.int64(), **dict.fromkeys(_SUM_COLUMNS, pa.binary())}
    )
    return pa.Table.from_pylist(list(contributions), schema)


def _sum_contributions(added: pa.Table) -> pa.Table:
    sums = {
        name: sum(map(pair_runs.unpacked, added[name].to_pylist()))
        for name in _SUM_COLUMNS
    }
    n_docs = len(sums["n_best"])
    spill_ids = pa.repeat(added["spill"][0], n_docs)
    return pa.table({"spill": spill_ids, "doc_no": np.arange(n_docs), **sums})


@dataclass(frozen=True)
class Alignment:
    """An aligned corpus: documents, runs by merge group (``lot``) and totals per radix partition."""

    _documents: DataFrame
    _runs: DataFrame
    _totals: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        tokenizers: WorkerSingleton[Aligner],
        groups_expr: str = "groups",
        spill_bytes: int = SPILL_BYTES,
        fan_in: int = FAN_IN,
    ) -> Alignment:
        """Align each text, prefixed with a space, and count the documents linking each token pair.

        The ``groups`` column is several times larger than the text, so ``groups_expr`` accepts a
        SQL expression to shrink it before staging. Special token strings are treated as plain text.
        Texts that are null, empty or do not round-trip byte for byte through both tokenizers
        produce no tokens. A very long text gets its own spill. Every row counts as a document,
        including duplicates and rows with null ids. Other columns are ignored.
        """
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_OR_EMPTY} AS text")
        spill_fn = partial(_spill_partition, tokenizers, spill_bytes)
        spills = texts.mapInArrow(spill_fn, from_arrow_schema(_SPILL_SCHEMA))
        staged_spills = files.stage_as_parquet(
            spills.withColumn("groups", F.expr(groups_expr))
        )
        documents = staged_spills.where("doc_no IS NOT NULL").select(
            "spill", *_DOCUMENT_FIELDS
        )
        n_merge_groups = 1 + documents.where("doc_no = 0").count() // fan_in
        merge_group_expr = f"pmod(xxhash64(spill), {n_merge_groups}) AS lot"
        runs = staged_spills.where("radix IS NOT NULL").selectExpr(
            "spill", merge_group_expr, *_RUN_FIELDS
        )

        def merge_level(level_runs: DataFrame) -> DataFrame:
            merge_groups = level_runs.select("radix", "lot", "pairs", "counts").groupBy(
                "radix", "lot"
            )
            return merge_groups.applyInArrow(_merge_run_group, _MERGED_SCHEMA)

        totals = merge_level(runs)
        while n_merge_groups > 1:
            totals = merge_level(totals.selectExpr("*", f"place DIV {fan_in} AS lot"))
            n_merge_groups = -(-n_merge_groups // fan_in)
        return cls(documents, runs, files.stage_as_parquet(totals.drop("place")))

    def documents(self) -> DataFrame:
        """Return alignment statistics with one row per document.

        In addition to ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, each row has:

        - ``n_best``: the number of links whose pair has the top count for its A id, including ties.
        - ``count_sum``: the sum of the pair counts over all of the document's links.
        - ``groups``: the serialized alignment groups, empty if the document has no tokens.
        """
        merge_groups = (
            self._runs.select("radix", "lot")
            .distinct()
            .toDF("radix", "lot")
            .hint("merge")
        )
        replicated_totals = merge_groups.join(self._totals, "radix").groupBy(
            "radix", "lot"
        )
        cogrouped = self._runs.groupBy("radix", "lot").cogroup(replicated_totals)
        sums = (
            cogrouped.applyInArrow(
                _compute_contributions, "spill bigint, n_best binary, count_sum binary"
            )
            .groupBy("spill")
            .applyInArrow(
                _sum_contributions,
                "spill bigint, doc_no bigint, n_best bigint, count_sum bigint",
            )
        )
        joined = self._documents.join(sums.hint("merge"), ["spill", "doc_no"], "left")
        return joined.fillna(0, list(_SUM_COLUMNS)).select(
            "doc_id", *_STAT_COLUMNS, *_SUM_COLUMNS, "groups"
        )

    def pairs(self) -> DataFrame:
        """Return the token mapping table: ``a_id``, ``b_id``, ``count`` and ``is_best``."""

        def decode_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in (run for batch in batches for run in batch.to_pylist()):
                pairs, counts = pair_runs.decode_counts(run)
                a_ids, b_ids = np.divmod(pairs, 1 << pair_runs.ID_BITS)
                is_best = pair_runs.unpacked(run["is_best"]) == 1
                column_names = ["a_id", "b_id", "count", "is_best"]
                yield pa.record_batch([a_ids, b_ids, counts, is_best], column_names)

        schema = "a_id bigint, b_id bigint, count bigint, is_best boolean"
        return self._totals.mapInArrow(decode_pairs, schema)
