-- uses: reply_statuses, reply_members
WITH wanted(member_name, kinds) AS (
    VALUES ('employee_count', ['INTEGER', 'NULL']), ('industry', ['VARCHAR']),
        ('domain', ['VARCHAR', 'NULL']), ('is_staffing', ['BOOLEAN']), ('is_nonprofit', ['BOOLEAN']),
        ('is_educational', ['BOOLEAN']), ('is_job_platform', ['BOOLEAN']))
SELECT response_id, member_name, request_key,
    CASE
        WHEN kinds IS NULL THEN 'unexpected'
        WHEN kind IS NULL THEN 'missing'
        WHEN NOT list_contains(kinds, kind) THEN 'wrong_type'
    END AS problem
FROM (SELECT response_id, wanted.* FROM reply_statuses, wanted WHERE status = 'ok')
FULL JOIN reply_members USING (response_id, member_name)
JOIN reply_statuses USING (response_id)
WHERE problem IS NOT NULL
