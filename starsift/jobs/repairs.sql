-- Brings stored reviews in line with the schema. Repeated ids are left for a person to judge.

-- A review without a text, a valid rating or a known bank cannot be mended.
DELETE FROM reviews
WHERE review_text IS NULL
    OR rating IS NULL
    OR rating NOT BETWEEN 1 AND 5
    OR NOT EXISTS (SELECT 1 FROM banks WHERE banks.bank_id = reviews.bank_id);

-- Overlong tags are cleared, so that the backfill job gives these reviews new ones.
UPDATE reviews
SET sentiment_label = CASE WHEN length(sentiment_label) <= 20 THEN sentiment_label END,
    identified_theme = CASE WHEN length(identified_theme) <= 128 THEN identified_theme END,
    source = left(coalesce(source, 'Google Play'), 64)
WHERE length(sentiment_label) > 20
    OR length(identified_theme) > 128
    OR length(source) > 64
    OR source IS NULL;
