-- uses: all_name_keys
-- Every ordered pair of keys, equal ones too, that scores 85 or more. All pairs are tried; the
-- conditions only skip those that differ in more letters or edits than such a score allows.
WITH described AS MATERIALIZED (
    SELECT name_key, length(name_key) AS size,
        regexp_replace(name_key, '[^\x00-\x7f]', '?', 'g') AS one_byte,
        list_bit_or(list_transform(
            string_split(name_key, ''), lambda letter: 1::BIGINT << (unicode(letter) % 62))) AS letters
    FROM all_name_keys),
plausible AS MATERIALIZED (
    SELECT a.name_key AS key_a, b.name_key AS key_b
    FROM described a, described b
    WHERE CASE
        WHEN bit_count(xor(a.letters, b.letters))::INT * 100 > 15 * (a.size + b.size) THEN false
        WHEN a.name_key >= b.name_key THEN false
        ELSE levenshtein(a.one_byte, b.one_byte) * 100 <= 15 * (a.size + b.size) END),
scored AS MATERIALIZED (
    SELECT key_a, key_b,
        list_reduce(
            string_split(key_a, ''),
            lambda above, letter: list_reduce(
                range(1, length(key_b) + 1),
                lambda cells, j: list_append(
                    cells, if(key_b[j] = letter, above[j] + 1, greatest(above[j + 1], cells[j]))),
                [0]),
            list_resize([0], length(key_b) + 1, 0))[-1] AS lcs,
        200::DOUBLE * lcs / (length(key_a) + length(key_b)) AS score
    FROM plausible)
SELECT key_a, key_b, score FROM scored WHERE score >= 85
UNION ALL
SELECT key_b, key_a, score FROM scored WHERE score >= 85
UNION ALL
SELECT name_key, name_key, 100 FROM all_name_keys
