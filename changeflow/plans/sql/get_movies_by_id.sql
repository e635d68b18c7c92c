-- Current documents of movie_index_5 whose id another index also holds.
WITH current_docs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) AS rn
        FROM movie_docs WHERE index_name = 'movie_index_5')
    WHERE rn = 1
)
SELECT doc_id, version, id, name, score, actors FROM current_docs
WHERE doc_id IN (SELECT doc_id FROM movie_docs WHERE index_name <> 'movie_index_5')
