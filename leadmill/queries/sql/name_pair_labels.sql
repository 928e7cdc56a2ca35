-- uses: approx_name_similarity_join, all_name_keys
WITH keyed AS (
    SELECT *, list_sort(list_transform([name_a, name_b], lambda name: regexp_replace(
        trim(regexp_replace(lower(coalesce(name, '')), '[^\pL\pN_]+', ' ', 'g')),
        '((^| )(bv|co|company|corp|corporation|gmbh|group|holding|holdings|inc|incorporated'
            || '|l l c|limited|llc|llp|lp|ltd|nv|pc|plc|pllc|sa))+$',
        ''))) AS pair
    FROM name_reviews),
judged AS (
    SELECT pair[1] AS key_a, pair[2] AS key_b,
        arg_max(same_company, (reviewed_at, review_id)) FILTER (same_company IS NOT NULL) AS label,
        max(reviewed_at) FILTER (same_company IS NOT NULL) AS labelled_at
    FROM keyed WHERE pair[1] NOT IN ('', pair[2]) GROUP BY ALL),
words AS (SELECT name_key, string_split(name_key, ' ') AS words FROM all_name_keys),
candidates AS (
    SELECT key_a, key_b FROM judged
    UNION SELECT key_a, key_b FROM approx_name_similarity_join
    UNION SELECT a.name_key, b.name_key FROM words a, words b
    WHERE a.name_key < b.name_key AND (a.words @> b.words OR b.words @> a.words))
SELECT key_a, key_b, label,
    CASE WHEN label IS NULL THEN 'unlabelled'
        WHEN labelled_at < TIMESTAMPTZ '2025-04-15 00:00:00+00' THEN 'train' ELSE 'test' END AS data_split
FROM candidates LEFT JOIN judged USING (key_a, key_b)
