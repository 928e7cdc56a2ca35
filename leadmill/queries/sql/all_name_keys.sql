-- uses: company_name_clean
SELECT name_key FROM company_name_clean
UNION
SELECT normalized_key FROM companies WHERE normalized_key <> ''
