-- uses: contact_candidate_gate
SELECT lookup_type, lookup_value, response_id, category, email, first_name, last_name, title
FROM contact_candidate_gate
WHERE category IN ('ceo', 'operations', 'marketing')
QUALIFY row_number() OVER (
    PARTITION BY lookup_type, lookup_value
    ORDER BY list_position(['ceo', 'operations', 'marketing'], category), email, response_id) = 1
