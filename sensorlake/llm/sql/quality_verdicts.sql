WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed_words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM placed_words
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_repeat_words
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) AS shifts(shift)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, source, body, len(words) AS n_words, coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
           n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)
),
lines AS (
    SELECT doc_id, source, n_words, base_failed, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
    FROM measured
),
described AS (
    SELECT *, regexp_replace(lower(line), '[^\pL\pM]+', '', 'g') AS letters,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words
    FROM lines
),
counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, letters) AS holders,
           count(DISTINCT content) OVER (PARTITION BY source) AS host_documents
    FROM described
),
marked AS (
    SELECT *, letters != '' AND holders > 10 AS shared, shared AND 100 * holders > 2 * host_documents AS host_wide
    FROM counted
),
weighed AS (
    SELECT *, 100 * sum(line_words * shared::INT) OVER doc > 50 * n_words AS mostly_shared,
           100 * sum(line_words * shared::INT) OVER doc >= 80 * n_words AS near_copy,
           NOT base_failed AND 100 * sum(line_words * host_wide::INT) OVER doc <= 50 * n_words AS viable
    FROM marked
    WINDOW doc AS (PARTITION BY doc_id)
),
grouped AS (
    SELECT *, count(DISTINCT content) FILTER (viable AND mostly_shared) OVER same_line AS members,
           count(DISTINCT content) FILTER (viable AND NOT mostly_shared) OVER same_line AS outsiders,
           min(doc_id) FILTER (viable AND mostly_shared) OVER same_line AS first_id
    FROM weighed
    WINDOW same_line AS (PARTITION BY source, letters)
),
spared AS (
    SELECT *, of_group AND (bool_or(of_group AND doc_id = first_id) OVER (PARTITION BY source, content)
                            OR near_copy AND outsiders <= 20) AS stays
    FROM (SELECT *, shared AND NOT host_wide AND holders > 20 AND members > outsiders AS of_group FROM grouped)
),
by_line AS (
    SELECT doc_id,
           count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0) AS n_dup_lines,
           coalesce(sum(line_words) FILTER (goes), 0)::BIGINT AS n_removed_words,
           count(*) FILTER (goes) AS n_removed_lines
    FROM (SELECT *, host_wide OR shared AND holders > 20 AND NOT stays AS goes FROM spared)
    GROUP BY doc_id
)
SELECT doc_id, n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND 100 * n_removed_words <= 50 * n_words AS kept,
       n_removed_words, n_removed_lines
FROM measured JOIN by_line USING (doc_id)
