WITH checked AS (
    SELECT count(*) AS element_count, [
        ('uri', 'not_null', count(*) - count(uri)),
        ('timestamp', 'not_null', count(*) - count(timestamp)),
        ('text', 'not_null', count(*) - count(text)),
        ('likes', 'of_type', count(*) FILTER (typeof(likes) <> 'INTEGER')),
        ('likes', 'between', count(*) FILTER (likes < 0)),
        ('reposts', 'between', count(*) FILTER (reposts < 0)),
        ('replies', 'between', count(*) FILTER (replies < 0))
    ] AS outcomes
    FROM ${trusted_posts}
)
SELECT 'trusted_posts' AS dataset,
       outcome[1] AS column_name,
       outcome[2] AS rule,
       element_count,
       outcome[3] AS unexpected_count,
       outcome[3] = 0 AS success
FROM (SELECT element_count, unnest(outcomes) AS outcome FROM checked)
