SELECT total_rows,
       incomplete_rows,
       total_rows - incomplete_rows - kept_rows AS repeated_rows,
       total_rows - kept_rows AS removed_rows,
       kept_rows
FROM (
    SELECT count(*) AS total_rows,
           count(*) FILTER (uri IS NULL OR timestamp IS NULL OR text IS NULL OR source IS NULL) AS incomplete_rows,
           (SELECT count(*) FROM ${first_complete_posts}) AS kept_rows
    FROM posts
)
