-- uses: reply_statuses
-- The last top-level member of each name in every readable reply.
SELECT response_id, m.key AS member_name, m.value,
    CASE WHEN regexp_full_match(m.value::VARCHAR, '-?[0-9]+') THEN 'INTEGER' ELSE m.type END AS kind
FROM (SELECT response_id, CASE WHEN status = 'ok' THEN text END AS record FROM reply_statuses),
    json_each(record) m
QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
