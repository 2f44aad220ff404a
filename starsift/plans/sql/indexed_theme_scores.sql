SELECT * FROM {{theme_scores}}
