-- uses: company_name_clean
SELECT *, 200::DOUBLE * lcs / (length(name_key) + length(registry_key)) AS score,
    score >= 90 AS is_match
FROM (
    SELECT *,
        list_reduce(
            string_split(name_key, ''),
            lambda above, letter: list_reduce(
                range(1, length(registry_key) + 1),
                lambda cells, j: list_append(
                    cells, if(registry_key[j] = letter, above[j] + 1, greatest(above[j + 1], cells[j]))),
                [0]),
            list_resize([0], length(registry_key) + 1, 0))[-1] AS lcs
    FROM (
        SELECT DISTINCT name_key, c.id AS company_id, c.normalized_key AS registry_key
        FROM company_name_clean p
        JOIN jobs j ON j.url = p.job_url AND j.url <> ''
        JOIN companies c ON c.id = j.company_id))
