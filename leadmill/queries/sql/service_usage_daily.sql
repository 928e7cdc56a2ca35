-- uses: reply_statuses, contact_candidate_gate, verifier_replies
WITH received AS (
    SELECT 'enrichment' AS service, [request_key] AS request, response_id, received_at,
        error IS NOT NULL AS is_failed, status = 'ok' AS is_useful
    FROM reply_statuses
    UNION
    SELECT 'finder', [lookup_type, lookup_value, category], response_id, received_at,
        error IS NOT NULL, response_id IN (SELECT response_id FROM contact_candidate_gate)
    FROM finder_responses
    UNION
    SELECT 'verifier', [email], response_id, received_at, failed, status = 'ok'
    FROM verifier_replies)
SELECT service, (received_at AT TIME ZONE 'UTC')::DATE AS reply_day, count(*) AS replies,
    count(*) FILTER (is_failed) AS failed, count(*) FILTER (is_useful) AS useful,
    count(*) FILTER (turn > 1) AS repeats, failed / replies AS failure_rate
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY service, request ORDER BY received_at, response_id) AS turn
    FROM received)
GROUP BY 1, 2
