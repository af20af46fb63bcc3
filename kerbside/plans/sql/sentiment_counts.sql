SELECT sentiment, count(*) AS post_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ${transport_sentiment_export}
GROUP BY sentiment
