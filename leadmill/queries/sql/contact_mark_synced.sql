-- uses: stream_ack_sync
SELECT id, if(contact_id IS NULL, c.synced_at, TIMESTAMPTZ '2025-06-09 00:00:00+00') AS synced_at,
    coalesce(a.external_lead_id, c.external_lead_id) AS external_lead_id,
    contact_id IS NOT NULL AS stamped
FROM contacts c LEFT JOIN stream_ack_sync a ON contact_id = id
