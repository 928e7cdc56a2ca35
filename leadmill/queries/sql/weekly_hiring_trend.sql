WITH dated AS MATERIALIZED (
    SELECT *, min(week_start) OVER (PARTITION BY search_role, company_id) AS first_week
    FROM (
        SELECT coalesce(search_role, '') AS search_role, company_id,
            date_trunc('week', run_timestamp AT TIME ZONE 'UTC')::DATE AS week_start
        FROM jobs)),
weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE
        AS week_start
    FROM dated),
counted AS (
    SELECT search_role, week_start, count(company_id) AS job_rows,
        count(DISTINCT company_id) AS company_count,
        count(DISTINCT company_id) FILTER (week_start = first_week) AS first_time_companies
    FROM (FROM (SELECT DISTINCT search_role FROM dated), weeks)
    LEFT JOIN dated USING (search_role, week_start)
    GROUP BY search_role, week_start)
SELECT *, job_rows - lag(job_rows) OVER by_week AS job_rows_change,
    avg(job_rows) OVER (by_week ROWS 3 PRECEDING) AS job_rows_avg4
FROM counted
WINDOW by_week AS (PARTITION BY search_role ORDER BY week_start)
