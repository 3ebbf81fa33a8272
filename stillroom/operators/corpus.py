"""Validating, sampling and splitting the review corpus."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.functions.hashing import seeded_digest, seeded_fraction
from stillroom.functions.sql import to_columns, literal, literal_list
from stillroom.options import DataOptions

IS_ACCEPTED = "status IN ('labelled', 'unlabelled')"

_STATUS = """CASE
    WHEN split IS NULL OR split NOT IN ('train', 'test', 'unsupervised') THEN 'bad_split'
    WHEN split = 'unsupervised' THEN 'unlabelled'
    WHEN label IN (0, 1) THEN 'labelled'
    ELSE 'bad_label' END"""


def deduplicate_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return one row per review with the given columns. Rows that share an id are duplicates."""
    return reviews.selectExpr("review_id", *columns).dropDuplicates(["review_id"])


def labelled(reviews: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits whose label is 0 or 1."""
    return reviews.filter(f"split IN ({literal_list(splits)}) AND label IN (0, 1)")


def with_status(reviews: DataFrame) -> DataFrame:
    """Add a ``status`` column: 'labelled', 'unlabelled' or the row's rejection reason."""
    return reviews.selectExpr("*", f"{_STATUS} AS status")


def deduplicate_with_counts(reviews: DataFrame) -> DataFrame:
    """Deduplicate by review id, keeping all columns and adding the row count as ``copies``."""
    first_exprs = [
        f"first({name}) AS {name}" for name in reviews.columns if name != "review_id"
    ]
    return reviews.groupBy("review_id").agg(
        *to_columns(*first_exprs, "count(*) AS copies")
    )


def class_balance(reviews: DataFrame) -> DataFrame:
    """Compute count, share and balanced weight per split and label from deduplicated reviews."""
    total = "sum(n_reviews) OVER (PARTITION BY split)"
    n_labels = "count(*) OVER (PARTITION BY split)"
    counts = reviews.groupBy("split", "label").agg(*to_columns("count(*) AS n_reviews"))
    return counts.selectExpr(
        "*",
        f"n_reviews / {total} AS share",
        f"{total} / ({n_labels} * n_reviews) AS balanced_weight",
    )


def _select_by_seeded_rank(
    reviews: DataFrame, group_col: str, seed: int, min_rank: str, max_rank: str
) -> DataFrame:
    """Select the distinct reviews ranked ``min_rank`` to ``max_rank`` per group by seeded hash.

    The bounds are SQL expressions over the group column and the group size ``n``. Digests are
    uniform, so their first four digits divide a group into 65,536 evenly sized buckets. The bucket
    counts identify which buckets contain the requested ranks, and only those are sorted. Groups
    are labels or splits, and the broadcast is bounded at 65,536 rows per group.
    """
    digest = seeded_digest("review_id", seed)
    hashed = reviews.selectExpr(
        "*", f"{digest} AS digest", f"left({digest}, 4) AS digest_range"
    )
    buckets = (
        hashed.groupBy(group_col, "digest_range")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {group_col} ORDER BY digest_range) - count AS n_before",
            f"sum(count) OVER (PARTITION BY {group_col}) AS n",
        )
        .filter(f"n_before < {max_rank} AND n_before + count >= {min_rank}")
    )
    rank_in_bucket = f"row_number() OVER (PARTITION BY {group_col}, digest_range ORDER BY digest, review_id)"
    return (
        hashed.join(F.broadcast(buckets), [group_col, "digest_range"])
        .selectExpr("*", f"n_before + {rank_in_bucket} AS place")
        .filter(f"place BETWEEN {min_rank} AND {max_rank}")
        .selectExpr(*reviews.columns, "digest", "place")
    )


def seeded_sample(reviews: DataFrame, sizes: Mapping[str, int], seed: int) -> DataFrame:
    """Sample each given split's first labelled reviews by seeded hash, with rank as ``place``."""
    ids = deduplicate_reviews(labelled(reviews, *sizes), "split", "label")
    size_cases = " ".join(
        f"WHEN {literal(split)} THEN {literal(n)}" for split, n in sizes.items()
    )
    return _select_by_seeded_rank(
        ids, "split", seed, "1", f"CASE split {size_cases} END"
    ).drop("digest")


def select_labelled_reviews(
    reviews: DataFrame, options: DataOptions, *splits: str
) -> DataFrame:
    """Return the labelled rows of the splits, taking a seeded sample where a size is configured."""
    rows = labelled(reviews, *splits)
    limits = {"train": options.n_train, "test": options.n_test}
    sizes = {split: limits[split] for split in splits if limits[split] is not None}
    if not sizes:
        return rows
    sampled = rows.join(
        seeded_sample(reviews, sizes, options.seed), "review_id", "left_semi"
    )
    return sampled.unionByName(rows.filter(f"split NOT IN ({literal_list(sizes)})"))


def stratified_fold_expr(train: DataFrame, options: DataOptions) -> str:
    """Build a SQL expression that assigns training reviews to folds, stratified by label.

    Only the last validation review of each label is collected, as a cutoff. Comparing against it
    is a plain expression, so folds are assigned without joining the review texts.
    """
    n_val = f"((n * {options.val_percent} + 50) DIV 100)"
    cutoffs = _select_by_seeded_rank(
        deduplicate_reviews(train, "label"), "label", options.seed, n_val, n_val
    )
    sort_key = f"struct({seeded_digest('review_id', options.seed)}, review_id)"
    val_conditions = [
        f"label = {cutoff.label} AND {sort_key} <= struct({literal_list([cutoff.digest, cutoff.review_id])})"
        for cutoff in cutoffs.collect()
    ]
    return f"if({' OR '.join(val_conditions) or 'false'}, 'val', 'fit')"


def hash_fold_expr(options: DataOptions) -> str:
    """Build a SQL expression that assigns a training review's fold from its id hash alone."""
    val_fraction = literal(options.val_percent / 100)
    return f"if({seeded_fraction('review_id', options.seed)} < {val_fraction}, 'val', 'fit')"


def with_folds(reviews: DataFrame, options: DataOptions) -> DataFrame:
    """Return the labelled rows, including duplicates, with a ``fold`` of 'fit', 'val' or 'test'."""
    fold_expr = stratified_fold_expr(
        select_labelled_reviews(reviews, options, "train"), options
    )
    rows = select_labelled_reviews(reviews, options, "train", "test")
    return rows.selectExpr("*", f"if(split = 'test', 'test', {fold_expr}) AS fold")


def select_fold_reviews(reviews: DataFrame, *folds: str) -> DataFrame:
    """Return the deduplicated reviews in the given folds, with fold, label and text."""
    return deduplicate_reviews(
        reviews.filter(f"fold IN ({literal_list(folds)})"), "fold", "label", "text"
    )
