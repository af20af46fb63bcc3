SELECT row_number() OVER (ORDER BY count(*) DESC, source)::INT AS account_rank,
       source AS account,
       count(*) AS post_count
FROM ${shown_posts}
GROUP BY source
QUALIFY account_rank <= 10
