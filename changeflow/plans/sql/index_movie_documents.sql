-- The highest version of every document of every index.
SELECT index_name, doc_id, version, id, name, score, actors FROM (
    SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY version DESC) AS rn
    FROM movie_docs)
WHERE rn = 1
