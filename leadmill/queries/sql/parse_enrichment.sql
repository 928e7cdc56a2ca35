-- uses: reply_statuses, reply_members
SELECT response_id, request_key, status,
    max(try_cast(value::VARCHAR AS BIGINT))
        FILTER (member_name = 'employee_count' AND kind = 'INTEGER') AS employee_count,
    max(value ->> '$') FILTER (member_name = 'industry' AND kind = 'VARCHAR') AS industry,
    max(value ->> '$') FILTER (member_name = 'domain' AND kind = 'VARCHAR') AS domain,
    CASE WHEN status = 'ok' THEN bool_or(member_name = 'is_staffing' AND is_set) END
        AS is_staffing,
    CASE WHEN status = 'ok' THEN bool_or(member_name = 'is_nonprofit' AND is_set) END
        AS is_nonprofit,
    CASE WHEN status = 'ok' THEN bool_or(member_name = 'is_educational' AND is_set) END
        AS is_educational,
    CASE WHEN status = 'ok' THEN bool_or(member_name = 'is_job_platform' AND is_set) END
        AS is_job_platform
FROM reply_statuses
LEFT JOIN (
    SELECT *, kind <> 'NULL' AND value::VARCHAR NOT IN ('false', '""', '[]', '{}')
        AND try_cast(value::VARCHAR AS DOUBLE) IS DISTINCT FROM 0 AS is_set
    FROM reply_members) USING (response_id)
GROUP BY response_id, request_key, status
