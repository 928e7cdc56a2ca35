-- uses: ack_reconcile
SELECT run_id, batch_no,
    CASE WHEN received_at IS NULL THEN 'no_reply' WHEN error IS NULL THEN 'answered' ELSE 'failed' END
        AS status,
    sent,
    CASE WHEN status = 'answered' THEN coalesce(len(created_leads), 0) END AS created,
    CASE WHEN status = 'answered' THEN coalesce(entries, 0) END AS reconciled,
    CASE WHEN status = 'answered' THEN coalesce(skipped_count, 0)::BIGINT END AS skipped,
    CASE WHEN status = 'answered' THEN coalesce(duplicated_leads, 0)::BIGINT END AS duplicated
FROM (SELECT run_id, batch_no, count(*) AS sent FROM export_manifest GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT * FROM export_acks) USING (run_id, batch_no)
LEFT JOIN (SELECT run_id, batch_no, count(*) AS entries FROM ack_reconcile GROUP BY ALL)
    USING (run_id, batch_no)
