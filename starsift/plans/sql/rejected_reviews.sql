WITH to_clean AS {{with_id_groups raw_reviews}}
SELECT row_no, bank, reason,
    CASE reason WHEN 'duplicate_id' THEN id_first WHEN 'duplicate_text' THEN text_first END
        AS kept_row_no
FROM {{judged_rows}}
WHERE reason IS NOT NULL
