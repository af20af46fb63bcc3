SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day,
       source,
       category,
       count(*) AS post_count,
       count(image_url) AS posts_with_image,
       sum(coalesce(likes, 0))::BIGINT AS likes
FROM ${classified_posts}
GROUP BY ALL
