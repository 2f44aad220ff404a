WITH to_clean AS {{with_id_groups raw_reviews}}
SELECT * FROM {{surviving_rows}}
