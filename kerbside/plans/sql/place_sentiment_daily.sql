WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
                THEN try_cast(timestamp AS TIMESTAMP)
                WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS stated
    FROM ${scored_transport_posts}
)
SELECT word AS place,
       coalesce(stated, received_at AT TIME ZONE 'UTC')::DATE AS day,
       count(*) AS post_count,
       count(*) FILTER (score >= 0) AS positive_posts,
       count(*) FILTER (score < 0) AS negative_posts,
       sum(coalesce(likes, 0))::BIGINT AS likes
FROM dated JOIN ${clean_terms} ON list_name = 'place' AND regexp_matches(clean_text, as_whole_words)
GROUP BY ALL
