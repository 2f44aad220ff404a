SELECT theme, keyword, count(row_no) AS hits,
    count(*) FILTER (contains(' ' || text || ' ', ' ' || keyword || ' ')) AS whole_word_hits,
    count(*) FILTER (identified_theme = theme) AS theme_wins
FROM {{theme_keywords}}
LEFT JOIN {{keyword_hits raw_reviews}} USING (theme, keyword)
LEFT JOIN {{assign_theme}} USING (row_no)
GROUP BY theme, keyword
