"""DuckDB reference queries for the feature jobs."""

from stillroom.plans import shared_sql as shared

_TERM_COUNTS_CTE = f"{shared.CORPUS_CTE}, {shared.TERM_COUNTS_CTE}"

TERM_COUNTS = f"WITH {_TERM_COUNTS_CTE} SELECT * FROM term_counts"

VOCABULARY = f"""
WITH {_TERM_COUNTS_CTE}, {shared.vocabulary('train')}
SELECT term, feature_id AS feature_no, corpus_count, doc_count, idf FROM vocabulary"""

FITTED_FEATURES = f"""
WITH {_TERM_COUNTS_CTE}, {shared.vocabulary('train')}, {shared.features('vocabulary')}
SELECT review_id, coalesce(term, '') AS term, feature_id AS feature_no, coalesce(tfidf, 0) AS tfidf
FROM corpus LEFT JOIN features USING (review_id)"""

SAVED_FEATURES = f"""
WITH {shared.SAVED_FEATURES_CTE}
SELECT review_id, coalesce(term, '') AS term, feature_id, coalesce(tfidf, 0) AS tfidf
FROM corpus LEFT JOIN features USING (review_id)"""

MONTHLY_COVERAGE = f"""
WITH {_TERM_COUNTS_CTE},
months AS (
    SELECT review_id,
        coalesce(strftime(make_timestamp(epoch_us(posted_at)), '%Y-%m'), 'unknown') AS posted_month
    FROM corpus),
marked AS (
    SELECT posted_month, review_id, term, n_words, term_count, feature_id IS NOT NULL AS is_known
    FROM months LEFT JOIN term_counts USING (review_id) LEFT JOIN saved_terms USING (term)),
strangers AS (
    SELECT posted_month, term AS top_unknown FROM marked WHERE n_words = 1 AND NOT is_known
    GROUP BY posted_month, term
    QUALIFY row_number() OVER (PARTITION BY posted_month ORDER BY sum(term_count) DESC, term) = 1)
SELECT posted_month, count(DISTINCT review_id) AS n_reviews,
    coalesce(sum(term_count) FILTER (n_words = 1), 0)::bigint AS n_tokens,
    coalesce(sum(term_count) FILTER (n_words = 1 AND is_known), 0)::bigint AS n_known,
    n_known / nullif(n_tokens, 0) AS coverage,
    n_reviews - count(DISTINCT review_id) FILTER (is_known) AS n_empty, top_unknown
FROM marked LEFT JOIN strangers USING (posted_month) GROUP BY posted_month, top_unknown"""
