SELECT *
FROM stored_reviews
ANTI JOIN (SELECT bank_id FROM stored_banks EXCEPT SELECT bank_id FROM bank_apps) USING (bank_id)
