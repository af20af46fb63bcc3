WITH ranks AS (
    SELECT source, row_number() OVER (ORDER BY count(*) DESC, source)::INT AS source_rank
    FROM ${transport_sentiment_export}
    GROUP BY source
)
SELECT source, sentiment, source_rank, count(*) AS post_count
FROM ${transport_sentiment_export} JOIN ranks USING (source)
WHERE source_rank <= 5
GROUP BY ALL
