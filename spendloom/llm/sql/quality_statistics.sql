-- The counts behind the fixed quality limits, for each document.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS content
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows
    WHERE content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeats
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
