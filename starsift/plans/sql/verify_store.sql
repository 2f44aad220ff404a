SELECT bank_id, bank_name, count(review_id) AS review_count,
    sign(sum(rating)) * ((2000 * abs(sum(rating)) + count(rating)) // (2 * count(rating))) / 1000
        AS avg_rating,
    (SELECT count(*) FROM stored_reviews) AS total_reviews
FROM {{upsert_banks}} LEFT JOIN stored_reviews USING (bank_id)
GROUP BY bank_id, bank_name
