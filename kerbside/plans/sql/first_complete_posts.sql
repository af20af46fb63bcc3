SELECT * REPLACE (lower(trim(text, ' ')) AS text)
FROM posts
WHERE uri IS NOT NULL AND timestamp IS NOT NULL AND text IS NOT NULL AND source IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY uri)
