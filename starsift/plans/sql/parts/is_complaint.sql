coalesce(lower(sentiment_label) = 'negative' OR rating <= 2, false)
