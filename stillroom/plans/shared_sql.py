"""Shared CTEs and SQL fragments used to build the DuckDB reference queries.

The queries favor readability over performance, so windows, recursion and cross joins are fine here.
"""

# Tokens are runs of two or more letters, numbers or underscores.
_TOKENS = r"regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}')"

CORPUS_CTE = """
corpus AS (SELECT DISTINCT * FROM reviews),
labelled AS (SELECT * FROM corpus WHERE split IN ('train', 'test') AND label IN (0, 1)),
train AS (SELECT * FROM labelled WHERE split = 'train'),
test AS (SELECT * FROM labelled WHERE split = 'test')"""

FOLDS_CTE = """
folds AS (
    SELECT review_id, label, CASE
        WHEN split = 'test' THEN 'test'
        WHEN row_number() OVER (
                PARTITION BY split, label ORDER BY md5(review_id || ':42'), review_id)
            <= (count(*) OVER (PARTITION BY split, label) + 5) // 10 THEN 'val'
        ELSE 'fit' END AS fold
    FROM labelled)"""

TERM_COUNTS_CTE = f"""
all_tokens AS (
    SELECT review_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT review_id, {_TOKENS} AS found FROM corpus)),
tokens AS (SELECT * FROM all_tokens WHERE token NOT IN (SELECT word FROM stop_words)),
term_counts AS (
    SELECT review_id, term, n_words, count(*) AS term_count
    FROM (
        SELECT review_id, token AS term, 1 AS n_words FROM tokens
        UNION ALL
        SELECT review_id,
            token || ' ' || lead(token) OVER (PARTITION BY review_id ORDER BY place), 2
        FROM tokens)
    WHERE term IS NOT NULL GROUP BY ALL)"""


def vocabulary(train_relation: str) -> str:
    """Build the ``vocabulary`` CTE, fitted on the reviews in the given table or subquery."""
    return f"""
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::int AS feature_id,
        corpus_count, doc_count,
        ln((1 + (SELECT count(*) FROM {train_relation})) / (1 + doc_count)) + 1 AS idf
    FROM (
        SELECT term, sum(term_count)::bigint AS corpus_count, count(*) AS doc_count
        FROM term_counts SEMI JOIN {train_relation} USING (review_id)
        GROUP BY term ORDER BY corpus_count DESC, term LIMIT 5000))"""


def features(terms_table: str) -> str:
    """Build the ``features`` CTE: non-zero TF-IDF values for the vocabulary in ``terms_table``."""
    return f"""
features AS MATERIALIZED (
    SELECT review_id, term, feature_id,
        term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY review_id)) AS tfidf
    FROM term_counts JOIN {terms_table} USING (term))"""


SAVED_FEATURES_CTE = f"{CORPUS_CTE}, {TERM_COUNTS_CTE}, {features('saved_terms')}"


def repaired(logit: str) -> str:
    """Return SQL that replaces a null or NaN logit with 0 and an infinite one with +/-10."""
    return f"""(CASE WHEN {logit} IS NULL OR isnan({logit}) THEN 0
        WHEN isinf({logit}) THEN 10 * sign({logit}) ELSE {logit}::double END)"""


def positive_class_prob(temperature: str | int) -> str:
    """Return SQL for the class-1 softmax probability of the logit columns ``z0`` and ``z1``."""
    exp_0, exp_1 = (
        f"exp(({z} - greatest(z0, z1)) / {temperature})" for z in ("z0", "z1")
    )
    return f"({exp_1} / ({exp_0} + {exp_1}))"


def teacher(dedup_keys: str = "review_id") -> str:
    """Build the ``teacher`` CTE: the latest output per key, if it has exactly two logits.

    Adds the predicted class and the temperature-scaled probability ``t``.
    """
    return f"""
latest_logits AS (
    SELECT * FROM teacher_logits
    QUALIFY row_number() OVER (PARTITION BY {dedup_keys} ORDER BY scored_at DESC) = 1),
teacher AS (
    SELECT *, {positive_class_prob(4)} AS t, (z1 > z0)::int AS teacher_class
    FROM (
        SELECT review_id, checkpoint_name, scored_at AS taught_at,
            {repaired('logits[1]')} AS z0, {repaired('logits[2]')} AS z1
        FROM latest_logits WHERE len(logits) = 2))"""


DISTILLATION_DATASET_CTE = """
frame AS (
    SELECT review_id, label AS hard_label, 1 - t AS soft_prob_0, t AS soft_prob_1,
        count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
            AS sample_weight,
        t / 2 + label / 2 AS target, text
    FROM train JOIN teacher USING (review_id))"""


def scores(dedup_keys: str = "model_id, review_id") -> str:
    """Build the ``scores`` CTE: the latest student score per key, if it is not null.

    Adds the probability ``p`` and the predicted class.
    """
    return f"""
scores AS (
    SELECT *, CASE WHEN isnan(score) THEN 0.5 ELSE least(1, greatest(0, score)) END AS p,
        (p > 0.5)::int AS student_class
    FROM (
        SELECT * FROM student_scores
        QUALIFY row_number() OVER (PARTITION BY {dedup_keys} ORDER BY scored_at DESC) = 1)
    WHERE score IS NOT NULL)"""


# Aggregate expressions that require the label and student_class columns.
CONFUSION_METRICS = """
    count(*) AS n,
    count(*) FILTER (label = 0 AND student_class = 0) AS true_negatives,
    count(*) FILTER (label = 0 AND student_class = 1) AS false_positives,
    count(*) FILTER (label = 1 AND student_class = 0) AS false_negatives,
    count(*) FILTER (label = 1 AND student_class = 1) AS true_positives,
    (true_negatives + true_positives) / n AS accuracy,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision_1,
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall_1,
    coalesce(2 * precision_1 * recall_1 / nullif(precision_1 + recall_1, 0), 0) AS f1"""


def calibration_query(key: str) -> str:
    """Build the final CTE and SELECT that compute ten reliability bins and the ECE per key.

    Requires a preceding ``tested`` CTE with the key, ``label`` and ``p`` columns.
    """
    return f"""
bins AS (
    SELECT {key}, bin_no::int AS bin_no, count(p) AS n,
        coalesce(avg(label), 0) AS positive_rate, coalesce(avg(p), 0) AS mean_prob
    FROM (SELECT DISTINCT {key}, bin_no FROM tested, range(10) AS numbers(bin_no))
    LEFT JOIN (SELECT *, least(9, floor(p * 10))::bigint AS bin_no FROM tested)
        USING ({key}, bin_no)
    GROUP BY {key}, bin_no)
SELECT *, sum(n * abs(positive_rate - mean_prob)) OVER model / sum(n) OVER model AS ece
FROM bins WINDOW model AS (PARTITION BY {key})"""


def mid_rank(keys: str, score: str) -> str:
    """Return SQL that ranks rows by score, assigning tied rows their average rank."""
    return f"""rank() OVER (PARTITION BY {keys} ORDER BY {score})
        + (count(*) OVER (PARTITION BY {keys}, {score}) - 1) / 2 AS mid_rank"""


# Aggregate expression that requires the label and mid_rank columns.
RANK_SUM_AUC = """coalesce((sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0), 0.5)"""


def json_object(text: str) -> str:
    """Return SQL that parses ``text`` as JSON, yielding null unless it is a well-formed object."""
    return f"(CASE WHEN json_type(try_cast({text} AS json)) = 'OBJECT' THEN {text} END)::json"


def json_number(value: str) -> str:
    """Return SQL that casts an unquoted JSON number to double, yielding null for other types."""
    is_number = f"json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"(CASE WHEN {is_number} THEN try_cast(({value})::varchar AS double) END)"


def finite_number(value: str) -> str:
    """Like ``json_number``, but also yield null for NaN and infinite values."""
    return f"(CASE WHEN isfinite({json_number(value)}) THEN {json_number(value)} END)"


def json_string(value: str) -> str:
    """Return SQL that extracts the text of a JSON string, yielding null for other types."""
    return f"(CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END)"


def member(document: str, path: str) -> str:
    """Return SQL that extracts the JSON value at a dot-separated path."""
    return f"json_extract({document}, '$.{path}')"
