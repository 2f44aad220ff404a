WITH audit AS (SELECT COLUMNS(*)::DOUBLE FROM {{null_audit}}), totals AS {{verify_store}}
SELECT measure, NULL::BIGINT AS bank_id, NULL::VARCHAR AS bank_name, value
FROM (UNPIVOT audit ON COLUMNS(*) INTO NAME measure VALUE value)
UNION ALL SELECT 'review_count', bank_id, bank_name, review_count FROM totals
UNION ALL SELECT 'avg_rating', bank_id, bank_name, avg_rating FROM totals
