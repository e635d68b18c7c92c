-- Current documents of movie_index_5 listing actor 温若岚, with how many times.
WITH current_docs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) AS rn
        FROM movie_docs WHERE index_name = 'movie_index_5')
    WHERE rn = 1
)
SELECT doc_id, name, CAST(len(list_filter(actors, lambda a: a.name = '温若岚')) AS INTEGER) AS appearances
FROM current_docs
WHERE len(list_filter(actors, lambda a: a.name = '温若岚')) > 0
