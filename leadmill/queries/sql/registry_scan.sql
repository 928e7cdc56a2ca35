SELECT id, name, normalized_key, passed_lookup, rejection_reason, employee_count, industry, domain
FROM companies
