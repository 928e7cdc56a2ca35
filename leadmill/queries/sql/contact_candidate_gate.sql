-- uses: split_person_names
SELECT DISTINCT response_id, lookup_type, lookup_value, category, valid_email AS email, first_name,
    last_name, coalesce(person_job_title, '') AS title
FROM finder_responses JOIN split_person_names USING (response_id)
WHERE error IS NULL AND email_status = 'valid' AND valid_email <> ''
