-- The first 20 current documents of movie_index_5 by score, highest first.
WITH current_docs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) AS rn
        FROM movie_docs WHERE index_name = 'movie_index_5')
    WHERE rn = 1
)
SELECT rank, doc_id, score FROM (
    SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, doc_id ASC) AS INTEGER) AS rank,
           doc_id, score
    FROM current_docs)
WHERE rank <= 20
