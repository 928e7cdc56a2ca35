SELECT run_id, batch_no, entry_pos, idx::INT AS idx, contact_id, entry.id AS lead_id
FROM (
    SELECT run_id, batch_no, unnest(created_leads) AS entry,
        (generate_subscripts(created_leads, 1) - 1)::INT AS entry_pos
    FROM (SELECT DISTINCT * FROM export_acks WHERE error IS NULL))
JOIN export_manifest USING (run_id, batch_no)
WHERE entry.index = idx AND idx >= 0 AND entry.id IS NOT NULL
