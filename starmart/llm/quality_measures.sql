-- The measures of each document's original text, and whether they alone reject it.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM places WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word_no FROM repeated) GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(covered.n_repeat_words, 0) > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
