WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), mentions AS (
    SELECT doc_id, place, CASE
        WHEN (word, lead(word) OVER w) = ('cc', 'by') THEN 'cc-by'
        WHEN (word, lead(word) OVER w, lead(word, 2) OVER w) = ('general', 'public', 'license') THEN 'gpl'
        WHEN (word, lead(word) OVER w, lead(word, 2) OVER w) = ('all', 'rights', 'reserved') THEN 'reserved'
    END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id, n_words
