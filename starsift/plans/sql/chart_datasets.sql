SELECT 'sentiment' AS chart, bank, sentiment_label AS item, pct AS value FROM {{sentiment_mix}}
UNION ALL
SELECT 'rating', bank, unnest(['whisker_low', 'q1', 'median', 'q3', 'whisker_high']),
    unnest([whisker_low, q1, median, q3, whisker_high])
FROM {{rating_distribution}}
UNION ALL
SELECT 'themes', bank, theme, review_count FROM {{theme_frequency}}
UNION ALL
SELECT 'keywords', bank, coalesce(term, 'Insufficient corpus for TF-IDF'), score
FROM (SELECT DISTINCT bank FROM scored_reviews WHERE bank IS NOT NULL)
LEFT JOIN (SELECT * FROM {{top_keywords}} WHERE rank <= 12) USING (bank)
UNION ALL
SELECT 'trend', bank, month, negative_share FROM {{negative_share_by_month}}
