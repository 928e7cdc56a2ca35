WITH checked AS (
    SELECT 'companies' AS table_name, id, NULL AS company_id,
        name IS NULL OR normalized_key IS NULL OR first_seen_at IS NULL AS lacks_value,
        count(normalized_key) OVER (PARTITION BY normalized_key) > 1 AS repeats
    FROM companies
    UNION ALL
    SELECT 'jobs', id, company_id, company_id IS NULL OR run_timestamp IS NULL, false FROM jobs
    UNION ALL
    SELECT 'contacts', id, company_id, company_id IS NULL OR created_at IS NULL,
        company_id IS NOT NULL AND count(email) OVER (PARTITION BY company_id, email) > 1
    FROM contacts
    UNION ALL
    SELECT 'runs', id, NULL, started_at IS NULL, false FROM runs)
SELECT table_name, id AS row_id, 'not_null' AS rule_name FROM checked WHERE id IS NULL OR lacks_value
UNION
SELECT table_name, id, 'unique' FROM checked WHERE repeats
UNION
SELECT table_name, id, 'primary_key' FROM checked GROUP BY table_name, id HAVING count(id) > 1
UNION
SELECT table_name, checked.id, 'foreign_key'
FROM checked ANTI JOIN companies ON companies.id = company_id
WHERE company_id IS NOT NULL
UNION
SELECT 'companies', id, 'check' FROM companies WHERE passed_lookup NOT IN ('yes', 'no')
