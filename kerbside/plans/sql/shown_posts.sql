SELECT source, category FROM ${scored_transport_posts}
UNION ALL
SELECT source, category FROM ${classified_posts} WHERE category = 'Other'
