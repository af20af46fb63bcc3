SELECT 'Transport' AS category, count(*) AS post_count FROM ${shown_posts} AS shown WHERE shown.category = 'Transport'
UNION ALL SELECT 'Other', count(*) FROM ${shown_posts} WHERE category = 'Other'
UNION ALL SELECT 'Total', count(*) FROM ${shown_posts}
