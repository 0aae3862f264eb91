"""DuckDB reference SQL for the corpus queries, covering the logic that SQL can express.

The statements read a dataset's tables by name. Tests compare their results with the query output.
"""

_WORDS_SQL = r"""
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
"""

QUALITY_VERDICTS_SQL = rf"""
WITH docs AS ({_WORDS_SQL}),
phrases AS (
    SELECT doc_id, unnest(range(len(words) - 4)) AS start,
        unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(len(words) - 4)]) AS phrase
    FROM docs
), repeated AS (
    SELECT doc_id, start FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS word FROM repeated)
    GROUP BY doc_id
), counts AS (
    SELECT
        doc_id,
        array_to_string(words, '') AS visible,
        len(words) AS n_words,
        coalesce(length(visible), 0) AS word_chars,
        coalesce(len(regexp_extract_all(visible, '[#*$%&|<>]')), 0) AS n_symbols,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines,
        coalesce(len(lines) - len(list_distinct(lines)), 0) AS n_dup_lines,
        coalesce(covered.n_repeat_words, 0) AS n_repeat_words
    FROM docs LEFT JOIN covered USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_dup_lines <= 30 * len(lines)
        AND 100 * n_symbols <= 25 * n_words
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words
        AND 2 * len(regexp_extract_all(visible, '[\pL\pM]')) >= word_chars
        AND 2 * len(regexp_extract_all(visible, '\p{{Lu}}')) <= word_chars AS kept
FROM counts
"""

REPEATED_PASSAGES_SQL = f"""
WITH docs AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS said
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, said IS NOT NULL AND min(doc_id) OVER (PARTITION BY said) < doc_id AS seen
    FROM windows
), marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
