-- uses: lead_export
SELECT batch_no, lead_count, payload FROM lead_export
