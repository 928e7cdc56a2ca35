-- uses: unsynced_contacts
SELECT contact_id, place // 1000 AS batch_no, (place % 1000)::INT AS idx,
    * EXCLUDE (contact_id, place)
FROM (SELECT *, row_number() OVER (ORDER BY contact_id) - 1 AS place FROM unsynced_contacts)
