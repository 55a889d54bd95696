-- Every pair of documents whose sets of five-word shingles have a similarity of 0.85 or more.
WITH cut AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place,
        concat_ws(' ', unnest(words), unnest(words[2:]), unnest(words[3:]), unnest(words[4:]),
            unnest(words[5:])) AS shingle
    FROM cut
), shingles AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, shingle FROM places WHERE place = 0 OR place + 5 <= n_words)
)
SELECT one.doc_id AS a, other.doc_id AS b
FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id < other.doc_id
GROUP BY one.doc_id, other.doc_id, one.size, other.size
HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
