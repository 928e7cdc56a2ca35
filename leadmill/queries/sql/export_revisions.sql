-- uses: export_batching, existing_lead_suppression
-- An export for which an acknowledgement has landed is not replaced.
WITH outcome AS (
    SELECT if(count(*) = 0, 2, 1) AS revision
    FROM export_acks
    WHERE run_id = (SELECT coalesce(max(id), 0) + 1 FROM runs)),
standing AS (
    SELECT contact_id, batch_no, idx FROM export_batching WHERE (FROM outcome) = 1
    UNION ALL
    SELECT contact_id, batch_no, idx FROM existing_lead_suppression WHERE (FROM outcome) = 2)
SELECT contact_id, a.batch_no AS old_batch_no, a.idx AS old_idx, b.batch_no, b.idx,
    CASE
        WHEN b.idx IS NULL THEN 'withdrawn'
        WHEN (a.batch_no, a.idx) = (b.batch_no, b.idx) THEN 'unchanged'
        ELSE 'moved' END AS change,
    (FROM outcome) AS revision
FROM export_batching a LEFT JOIN standing b USING (contact_id)
