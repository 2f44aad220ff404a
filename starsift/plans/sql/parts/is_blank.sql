coalesce({{trimmed $1}}, '') = ''
