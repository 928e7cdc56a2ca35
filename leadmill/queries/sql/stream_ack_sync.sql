-- uses: ack_reconcile
SELECT contact_id, lead_id AS external_lead_id, run_id, received_at AS synced_at
FROM ack_reconcile
JOIN (SELECT DISTINCT run_id, batch_no, received_at FROM export_acks) USING (run_id, batch_no)
WHERE contact_id IN (SELECT id FROM contacts WHERE contacts.synced_at IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY contact_id ORDER BY run_id DESC, batch_no DESC, entry_pos DESC) = 1
