SELECT *,
       regexp_replace(
           regexp_replace(lower(text), 'http[^\t-\r\x85\pZ]+', '', 'g'), '[^\pL\pN_\t-\r\x85\pZ]', '', 'g'
       ) AS clean_text,
       (
           SELECT if(
               bool_or(list_name = 'topic') AND bool_or(list_name = 'place') AND NOT bool_or(list_name = 'exclusion'),
               'Transport',
               'Other'
           )
           FROM ${clean_terms}
           WHERE CASE WHEN contains(clean_text, word)
                      THEN list_name = 'exclusion' OR regexp_matches(clean_text, as_whole_words) END
       ) AS category
FROM ${first_complete_posts}
