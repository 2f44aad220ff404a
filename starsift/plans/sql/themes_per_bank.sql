WITH cleaned AS MATERIALIZED {{clean_reviews}}, corpus AS (
    SELECT row_no AS doc, bank AS grp, review AS text FROM cleaned
), keywords AS (
    SELECT grp AS bank, list(term ORDER BY rank) AS terms
    FROM {{ranked_terms}}
    WHERE rank <= 15
    GROUP BY grp
), themes AS (
    SELECT bank, identified_theme AS theme, count(*) AS n
    FROM cleaned JOIN {{best_themes cleaned}} USING (row_no)
    WHERE bank IS NOT NULL
    GROUP BY ALL
)
SELECT bank, sum(n)::BIGINT AS review_count, coalesce(any_value(terms), []) AS top_keywords,
    list({'theme': theme, 'n': n} ORDER BY theme) AS theme_distribution
FROM themes LEFT JOIN keywords USING (bank)
GROUP BY bank
