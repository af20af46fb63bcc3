SELECT row_number() OVER (ORDER BY row_id)::INT AS card_no,
       uri, source, text,
       if(score >= 0, 'POSITIVE', 'NEGATIVE') AS sentiment
FROM ${scored_transport_posts}
QUALIFY card_no <= 12
