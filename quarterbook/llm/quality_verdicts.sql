-- Each document's measures, the lines that its source repeats, and whether it is kept.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, word, lead(word, 1) OVER later AS second, lead(word, 2) OVER later AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE third IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1),
         range(3) steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, md5(body) AS digest, line, regexp_replace(line, '[\x20\x09-\x0D]', '', 'g') AS dense,
           lower(regexp_replace(dense, '[0-9]+', '0', 'g')) AS normal
    FROM (SELECT doc_id, source, body, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE dense <> ''
), frequent AS (
    SELECT source, normal FROM lines GROUP BY source, normal HAVING count(DISTINCT digest) > 4
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(frequent.normal) AS n_removed_lines,
           sum(length(dense)) FILTER (frequent.normal IS NOT NULL) AS removed
    FROM lines LEFT JOIN frequent ON lines.source IS NOT DISTINCT FROM frequent.source AND lines.normal = frequent.normal
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(removed, 0)::BIGINT AS removed_chars
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
), judged AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           word_chars - removed_chars < 0.4::DOUBLE * word_chars AS depleted
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, depleted, n_removed_lines, removed_chars
FROM judged
