WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT *, row_number() OVER () AS text_no
    FROM (SELECT DISTINCT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts)
), words AS (
    SELECT is_item, id, text_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT is_item, id, text_no, concat_ws(
        ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w
    ) AS shingle
    FROM words
    WINDOW w AS (PARTITION BY text_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY text_no) AS n_shingles FROM shingles WHERE is_item
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS n_shared, i.n_shingles, count(*) / i.n_shingles AS containment
FROM shingles d JOIN items i ON d.shingle = i.shingle AND NOT d.is_item
GROUP BY d.id, i.id, i.text_no, i.n_shingles
HAVING 5 * count(*) >= 4 * i.n_shingles
