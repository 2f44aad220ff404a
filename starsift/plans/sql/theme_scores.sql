SELECT row_no, theme, count(*)::INTEGER AS score, list(keyword ORDER BY keyword) AS matched
FROM {{keyword_hits raw_reviews}}
GROUP BY row_no, theme
