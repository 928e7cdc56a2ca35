WITH hosts AS (
    SELECT raw_domain, count(*) AS uses, lower(
        regexp_replace(raw_domain, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')
    ) AS host
    FROM (SELECT company_site AS raw_domain FROM postings UNION ALL SELECT domain FROM companies)
    WHERE raw_domain IS NOT NULL
    GROUP BY raw_domain),
checked AS (
    SELECT *, CASE
        WHEN host = '' THEN 'empty'
        WHEN host NOT LIKE '%.%' THEN 'no_dot'
        WHEN host LIKE '% %' THEN 'has_space'
        WHEN EXISTS (
            FROM blocked_domains b WHERE host = b.domain OR ends_with(host, '.' || b.domain))
            THEN 'blocked'
        ELSE 'ok'
    END AS status
    FROM hosts)
SELECT raw_domain, uses, status, CASE WHEN status = 'ok' THEN host END AS domain FROM checked
