"""DuckDB reference queries for the corpus jobs."""

from stillroom.plans.shared_sql import CORPUS_CTE, FOLDS_CTE

INGESTED_REVIEWS = """
SELECT review_id, split, label,
    CASE WHEN split = 'unsupervised' THEN 'unlabelled'
        WHEN split IN ('train', 'test') AND label IN (0, 1) THEN 'labelled'
        WHEN split IN ('train', 'test') THEN 'bad_label' ELSE 'bad_split' END AS status,
    count(*) AS copies, coalesce(length(text), 0) AS n_chars
FROM reviews GROUP BY ALL"""

SEEDED_SAMPLE = f"""
WITH {CORPUS_CTE}
SELECT review_id, split, label,
    row_number() OVER (PARTITION BY split ORDER BY md5(review_id || ':42'), review_id) AS place
FROM labelled QUALIFY place <= CASE split WHEN 'train' THEN 11000 ELSE 1000 END"""

STRATIFIED_FOLDS = (
    f"WITH {CORPUS_CTE}, {FOLDS_CTE} SELECT * FROM folds WHERE fold != 'test'"
)

HASH_FOLDS = f"""
WITH {CORPUS_CTE}
SELECT review_id, label,
    CASE WHEN ('0x' || left(md5(review_id || ':42'), 8))::bigint / 2 ** 32 < 0.1
        THEN 'val' ELSE 'fit' END AS fold
FROM train"""

CLASS_WEIGHTS = f"""
WITH {CORPUS_CTE},
splits AS (SELECT split, count(*) AS n, count(DISTINCT label) AS k FROM labelled GROUP BY split)
SELECT split, label, count(*) AS n_reviews, n_reviews / n AS share,
    n / (k * n_reviews) AS balanced_weight
FROM labelled JOIN splits USING (split) GROUP BY split, label, n, k"""
