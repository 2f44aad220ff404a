coalesce(lower(sentiment_label) = 'positive' OR rating >= 4, false)
