SELECT *
FROM (
    SELECT 'companies' AS table_name, id AS row_id, id AS company_id FROM companies
    UNION ALL SELECT 'jobs', id, company_id FROM jobs
    UNION ALL SELECT 'contacts', id, company_id FROM contacts)
WHERE company_id NOT IN (
    SELECT id FROM companies WHERE rejection_reason IN ('staffing', 'job_platform'))
