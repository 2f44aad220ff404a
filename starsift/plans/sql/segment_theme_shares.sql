SELECT * EXCLUDE (total), review_count / total AS share FROM {{segment_themes}} WHERE rank <= 3
