-- uses: dedupe_survivors, company_name_clean
SELECT *
FROM company_name_clean
WHERE seq IN (SELECT place FROM dedupe_survivors WHERE scope = 'postings' AND threshold = 90)
