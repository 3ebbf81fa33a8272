"""Hamming-distance similarity join on 64-bit fingerprints, keyed on covering-code anchors.

If x is within the covering radius of an anchor (a codeword) and y is within t bits of x, then y is
within the radius plus t of that anchor. Each fingerprint is therefore *indexed* under its nearest
anchor and *probes* all anchors within the extended radius. Probes are compared only with indexed
fingerprints.

A code over all 64 bits would need tens of thousands of probes per fingerprint. Instead, 31 bits of
each half are covered separately by the perfect Hamming code: 2^26 anchors of radius 1. The maximum
distance is split into per-half thresholds, e.g. 2 and 1 for a distance of 4: a pair that exceeds
both differs in at least 5 bits. This takes 172 probes and has no false negatives.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations
from operator import xor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillroom.llm.frames import constant_array
from stillroom.sources.files import stage_as_parquet

CHECK_BITS = 5
CODE_BITS = 2**CHECK_BITS - 1
HALF_BITS = 32
MAX_DISTANCE = 7
TILE_SIZE = 1024

# Bit positions are 1-based. A word's syndrome is the XOR of the positions of its set bits: 0 for
# an anchor, otherwise the position of the single bit to flip to reach the nearest anchor.
_POSITIONS = range(1, CODE_BITS + 1)


def _bit_mask(positions) -> int:
    return sum(1 << position - 1 for position in positions)


def _anchors_within(half: int, radius: int) -> Column:
    """Return anchors within ``radius`` bits of one ``fingerprint`` half, tagged with its index."""
    masks_by_syndrome: list[list[int]] = [[] for _ in range(2**CHECK_BITS)]
    for n_bits in range(radius + 1):
        for positions in combinations(_POSITIONS, n_bits):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                _bit_mask(positions) | half << CODE_BITS
            )

    word = F.shiftrightunsigned("fingerprint", half * HALF_BITS).bitwiseAND(
        _bit_mask(_POSITIONS)
    )
    syndrome = sum(
        F.bit_count(word.bitwiseAND(_bit_mask(p for p in _POSITIONS if p >> bit & 1)))
        % 2
        * 2**bit
        for bit in range(CHECK_BITS)
    )
    # An XOR mask maps a word to an anchor if and only if it has the same syndrome as the word.
    start = constant_array(accumulate(map(len, masks_by_syndrome), initial=1))[
        syndrome
    ].cast("int")
    count = constant_array(map(len, masks_by_syndrome))[syndrome].cast("int")
    matching_masks = F.slice(
        constant_array(mask for group in masks_by_syndrome for mask in group),
        start,
        count,
    )
    return F.transform(matching_masks, lambda mask: mask.bitwiseXOR(word))


def _replicate_to_anchors(fingerprints: DataFrame, radii: list[int]) -> DataFrame:
    anchors = F.concat(
        *(_anchors_within(half, radius) for half, radius in enumerate(radii))
    )
    return fingerprints.select(F.explode(anchors).alias("anchor"), "fingerprint")


def _join_on_anchor(indexed: DataFrame, probes: DataFrame, tile_size: int) -> DataFrame:
    """Join each probe to its anchor's indexed fingerprints, collected into ``residents`` arrays.

    Skewed anchors are salted into tiles of at most roughly ``tile_size`` fingerprints. Each tile
    has its own join key, which spreads the work across tasks. An indexed fingerprint belongs to
    one tile, and probes are replicated to all tiles.
    """
    tile_counts = indexed.groupBy("anchor").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    skewed_anchors = stage_as_parquet(tile_counts.filter("n_tiles > 1"))

    def salt_anchors(df: DataFrame, salt_expr: str) -> DataFrame:
        with_tile_counts = df.join(skewed_anchors, "anchor", "left").fillna(
            {"n_tiles": 1}
        )
        salted_key = f"anchor + shiftleft(tile, {HALF_BITS}) AS anchor"
        return with_tile_counts.selectExpr("*", f"{salt_expr} AS tile").selectExpr(
            salted_key, "fingerprint"
        )

    grouped_index = salt_anchors(
        indexed, "pmod(xxhash64(fingerprint), n_tiles)"
    ).groupBy("anchor")
    buckets = grouped_index.agg(F.collect_list("fingerprint").alias("residents"))
    salted_probes = salt_anchors(probes, "explode(sequence(0L, n_tiles - 1))")
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might
    # otherwise broadcast the probe side.
    return salted_probes.join(buckets.hint("merge"), "anchor")


def _prune_neighbours(neighbours: str, max_distance: int) -> str:
    """Greedily drop neighbours within ``max_distance`` of an already retained neighbour."""
    is_covered = f"exists(kept, other -> bit_count(other ^ next) <= {max_distance})"
    return f"""aggregate(sort_array({neighbours}), cast(array() AS array<bigint>),
        (kept, next) -> if({is_covered}, kept, array_append(kept, next)))"""


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build edges (``high``, ``low``) that preserve the similarity graph's connected components.

    Fingerprints are similar if they differ in at most ``max_distance`` bits. ``fingerprint`` values
    must be distinct. Each links only to smaller fingerprints, and to just one of any two that are
    similar to each other, since by induction those are already connected. A near-duplicate cluster
    therefore yields a few edges per member rather than all pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    thresholds = [t for t in (max_distance // 2, (max_distance - 1) // 2) if t >= 0]
    # The rows are small but about to be exploded, so pin the partition count to prevent coalescing.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, F.xxhash64("fingerprint")
    )
    indexed = _replicate_to_anchors(repartitioned, [1 for _ in thresholds])
    probes = _replicate_to_anchors(
        repartitioned, [1 + threshold for threshold in thresholds]
    )

    neighbours_expr = f"""filter(residents,
        other -> other < fingerprint AND bit_count(other ^ fingerprint) <= {max_distance})"""
    matches = _join_on_anchor(indexed, probes, tile_size).selectExpr(
        "fingerprint AS high",
        f"{_prune_neighbours(neighbours_expr, max_distance)} AS found",
    )
    adjacency = matches.groupBy("high").agg(
        F.flatten(F.collect_set("found")).alias("found")
    )
    return adjacency.selectExpr(
        "high", f"explode({_prune_neighbours('found', max_distance)}) AS low"
    )
