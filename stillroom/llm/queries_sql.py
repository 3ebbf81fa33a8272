"""DuckDB reference queries that define the expected report results for the ``documents`` table."""

from stillroom.llm.quality_rules import STOP_WORDS

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body FROM documents
), parts AS MATERIALIZED (
    SELECT *, regexp_extract_all(body, '[^ \t-\r]+') AS words,
        [trim(line, blanks) FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^ \t-\r]')] AS bare_lines,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM (SELECT *, ' ' || chr(9) || chr(11) || chr(12) || chr(13) AS blanks FROM texts)
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), phrases AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeats) GROUP BY ALL
), counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        len([x FOR x IN words IF list_contains({STOP_WORDS}, lower(x))]) AS n_stop_words,
        len([x FOR x IN words IF NOT regexp_matches(x, '\pL')]) AS n_letterless,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
        len(lines) AS n_lines,
        len([x FOR x IN bare_lines IF regexp_matches(x, '^[-*•‣◦▪]')]) AS n_bullets,
        len([x FOR x IN bare_lines IF ends_with(x, '...') OR ends_with(x, '…')]) AS n_ellipses
    FROM parts LEFT JOIN covered USING (row_no)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'length', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(10 * n_letterless > 3 * n_words, 'letterless_words', NULL),
        if(2 * n_capitals > word_chars, 'capitals', NULL),
        if(100 * n_stop_words < 3 * n_words, 'stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(10 * n_bullets > 9 * n_lines, 'bullet_lines', NULL),
        if(10 * n_ellipses > 3 * n_lines, 'ellipsis_lines', NULL)) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged
"""
