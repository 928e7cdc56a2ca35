SELECT seq,
    coalesce(regexp_replace(company, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'), '')
        AS name,
    regexp_replace(
        trim(regexp_replace(lower(name), '[^\pL\pN_]+', ' ', 'g')),
        '((^| )(bv|co|company|corp|corporation|gmbh|group|holding|holdings|inc|incorporated'
            || '|l l c|limited|llc|llp|lp|ltd|nv|pc|plc|pllc|sa))+$',
        '') AS name_key,
    name_key <> '' AS usable
FROM postings
