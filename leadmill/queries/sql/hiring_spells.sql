WITH gaps AS (
    SELECT *, lag(run_timestamp) OVER (PARTITION BY company_id ORDER BY run_timestamp, id) AS previous
    FROM jobs),
spells AS (
    SELECT *, count(*) FILTER (coalesce(run_timestamp > previous + INTERVAL 336 HOURS, true))
        OVER (PARTITION BY company_id ORDER BY run_timestamp, id) AS spell
    FROM gaps)
SELECT company_id, spell::INT AS spell_no, min(run_timestamp) AS started_at,
    max(run_timestamp) AS ended_at, count(*) AS job_rows, count(DISTINCT search_role) AS roles
FROM spells
GROUP BY company_id, spell
