-- uses: ack_reconcile
WITH resent AS (
    SELECT contact_id, count(*) AS sends, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
        count(received_at) AS answered_sends,
        contact_id IN (SELECT contact_id FROM ack_reconcile) AS created
    FROM export_manifest
    LEFT JOIN (SELECT DISTINCT * FROM export_acks WHERE error IS NULL) USING (run_id, batch_no)
    GROUP BY contact_id
    HAVING count(DISTINCT run_id) >= 2)
SELECT *,
    NOT created AND answered_sends >= 2
        AND contact_id IN (SELECT id FROM contacts WHERE synced_at IS NULL) AS stuck
FROM resent
