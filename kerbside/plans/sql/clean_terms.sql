SELECT DISTINCT list_name,
       regexp_replace(
           regexp_replace(lower(term), 'http[^\t-\r\x85\pZ]+', '', 'g'), '[^\pL\pN_\t-\r\x85\pZ]', '', 'g'
       ) AS word,
       '(^|[\t-\r\x85\pZ])' || word || '($|[\t-\r\x85\pZ])' AS as_whole_words
FROM term_lists
WHERE regexp_matches(word, '[\pL\pN_]')
