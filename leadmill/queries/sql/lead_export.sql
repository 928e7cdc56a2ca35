-- uses: export_batching
SELECT *,
    to_json({campaign_id: 'campaign-1', skip_if_in_workspace: true, leads: leads})::VARCHAR AS payload
FROM (
    SELECT batch_no, count(*)::INT AS lead_count, list(contact_id ORDER BY idx) AS contact_ids,
        list({
            email: coalesce(email, ''),
            first_name: coalesce(first_name, ''),
            last_name: coalesce(last_name, ''),
            company_name: coalesce(company_name, ''),
            job_title: coalesce(title, '')} ORDER BY idx) AS leads
    FROM export_batching
    GROUP BY batch_no)
