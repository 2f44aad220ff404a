SELECT DISTINCT theme, theme_order, keyword
FROM (SELECT theme, theme_order, unnest(keywords) AS keyword FROM theme_rules)
WHERE keyword <> ''
