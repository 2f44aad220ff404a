SELECT bank, format(
    '{}: n={}, mean rating={}, positive={}%, neutral={}%, negative={}%, dominant theme={}',
    bank, n, mean, positive, neutral, negative, coalesce(top_theme, 'None')
) AS line
FROM {{printed_figures}}
