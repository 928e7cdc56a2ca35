SELECT first_month, verdict, reason, count(*) AS company_count,
    count(*) / sum(count(*)) OVER (PARTITION BY first_month) AS company_share,
    median(employee_count::DOUBLE) AS median_employees
FROM (
    SELECT date_trunc('month', first_seen_at AT TIME ZONE 'UTC')::DATE AS first_month,
        CASE lower(passed_lookup) WHEN 'yes' THEN 'yes' WHEN 'no' THEN 'no' ELSE 'pending' END
            AS verdict,
        coalesce(CASE WHEN verdict = 'no' THEN rejection_reason END, '') AS reason,
        employee_count
    FROM companies)
GROUP BY first_month, verdict, reason
