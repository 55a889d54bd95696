-- Where each document names the MIT, Apache or General Public License.
WITH cut AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest(words) AS word, unnest(words[2:]) AS word_2, unnest(words[3:]) AS word_3
    FROM cut
), mentions AS (
    SELECT doc_id, place, CASE
        WHEN word = 'mit' AND word_2 = 'license' THEN 'mit'
        WHEN word = 'apache' AND word_2 = 'license' THEN 'apache'
        WHEN word = 'general' AND word_2 = 'public' AND word_3 = 'license' THEN 'gpl'
    END AS label
    FROM places WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM cut LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id
