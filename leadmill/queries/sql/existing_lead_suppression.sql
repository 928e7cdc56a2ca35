-- uses: unsynced_contacts
SELECT contact_id, email, company_name, place // 1000 AS batch_no, (place % 1000)::INT AS idx
FROM (
    SELECT *, row_number() OVER (ORDER BY contact_id) - 1 AS place
    FROM unsynced_contacts u
    ANTI JOIN known_emails k
        ON lower(regexp_replace(u.email, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'))
        = lower(regexp_replace(k.email, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')))
