-- uses: contact_request_build, decision_maker_priority
SELECT company_id, r.lookup_type, r.lookup_value,
    EXISTS (
        FROM finder_responses f
        WHERE f.lookup_type = r.lookup_type AND f.lookup_value = r.lookup_value) AS answered,
    email, first_name, last_name, title
FROM contact_request_build r LEFT JOIN decision_maker_priority USING (lookup_type, lookup_value)
