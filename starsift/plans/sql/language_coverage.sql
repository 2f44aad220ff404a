SELECT bank, count(*) AS review_count,
    count(*) FILTER (
        length(regexp_replace(review, '\P{L}|[A-Za-z]', '', 'g'))
        > length(regexp_replace(review, '\P{L}', '', 'g')) / 2
    ) AS other_script,
    count(*) FILTER ({{normalized_text review}} = '') AS empty_normalized,
    count(*) FILTER (row_no NOT IN (SELECT row_no FROM {{lexicon_tokens}})) AS no_lexicon_word
FROM raw_reviews
WHERE bank IS NOT NULL AND NOT {{is_blank review}}
GROUP BY bank
