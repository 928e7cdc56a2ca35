SELECT seq, (SELECT coalesce(max(id), 0) FROM jobs) + row_number() OVER (ORDER BY seq) AS id
FROM postings
