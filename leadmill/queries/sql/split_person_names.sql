SELECT DISTINCT response_id, person_full_name, coalesce(words[1], '') AS first_name,
    coalesce(array_to_string(words[2:], ' '), '') AS last_name
FROM (
    SELECT *, regexp_extract_all(person_full_name, '[^\s\pZ\x0b\x1c-\x1f\x85]+') AS words
    FROM finder_responses)
