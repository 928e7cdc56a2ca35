SELECT *,
    CASE
        WHEN error IS NOT NULL THEN 'error'
        WHEN stop_reason = 'pause_turn' THEN 'paused'
        WHEN stop_reason = 'refusal' THEN 'refused'
        WHEN text IS NULL OR text = '' THEN 'no_text'
        WHEN NOT json_valid(text) THEN 'no_record'
        WHEN json_type(text) <> 'OBJECT' OR len(json_keys(text)) = 0 THEN 'no_record'
        ELSE 'ok'
    END AS status
FROM (
    SELECT DISTINCT response_id, request_key, received_at, error, stop_reason,
        list_filter(content, lambda block: block.type = 'text')[1].text AS text
    FROM enrichment_responses)
