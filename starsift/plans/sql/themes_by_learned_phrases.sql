WITH tagged AS (
    SELECT DISTINCT string_split({{normalized_text review_text}}, ' ') AS words,
        identified_theme AS theme
    FROM scored_reviews WHERE identified_theme IS NOT NULL
), sightings AS (
    SELECT theme, unnest(list_distinct(flatten(list_transform(words, lambda word, i: [
        word || ' ' || words[i + 1], word || ' ' || words[i + 1] || ' ' || words[i + 2]
    ])))) AS keyword
    FROM tagged
), learned AS (
    SELECT theme, keyword FROM sightings WHERE length(keyword) >= 8 GROUP BY theme, keyword
    QUALIFY count(*) >= 3 AND 100 * count(*) >= 80 * sum(count(*)) OVER (PARTITION BY keyword)
), dictionary AS (
    SELECT theme, theme_order, keyword FROM learned JOIN theme_rules USING (theme)
    UNION SELECT * FROM {{theme_keywords}}
), searched AS MATERIALIZED (
    SELECT row_no, {{normalized_text review}} AS text FROM raw_reviews
), best AS (
    SELECT row_no, theme FROM searched JOIN dictionary ON contains(text, keyword)
    GROUP BY row_no, theme, theme_order
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY count(*) DESC, theme_order) = 1
)
SELECT row_no, by_rules.identified_theme AS rule_theme,
    coalesce(theme, 'General Feedback') AS identified_theme
FROM {{assign_theme}} AS by_rules LEFT JOIN best USING (row_no)
