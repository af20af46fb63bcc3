SELECT uri, timestamp, text, source, score, if(score >= 0, 'POSITIVE', 'NEGATIVE') AS sentiment
FROM ${scored_transport_posts}
