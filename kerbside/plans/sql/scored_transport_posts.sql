SELECT *,
       (
           SELECT count(*) FILTER (list_name = 'positive') - count(*) FILTER (list_name = 'negative')
           FROM unnest(regexp_split_to_array(clean_text, '[\t-\r\x85\pZ]')) AS words (word)
           JOIN ${clean_terms} USING (word)
       )::INT AS score
FROM ${classified_posts} AS post
WHERE category = 'Transport' AND NOT EXISTS (
    FROM term_lists AS rule
    WHERE list_name = 'mute' AND contains(lower(post.source), lower(rule.source)) AND contains(text, lower(term))
)
