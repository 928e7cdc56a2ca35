-- uses: decision_maker_priority, normalize_verification
SELECT * EXCLUDE (response_id)
FROM decision_maker_priority
WHERE email IN (SELECT email FROM normalize_verification WHERE is_ok)
