-- The counts behind the quality rules, and whether a document is too short or too repetitive.
WITH cut AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest(words) AS word, unnest(words[2:]) AS word_2, unnest(words[3:]) AS word_3
    FROM cut
), repeated AS (
    SELECT doc_id, place FROM windows WHERE word_3 IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, word_2, word_3) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT spot) AS spots
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS spot FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(spots, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM cut LEFT JOIN covered USING (doc_id)
