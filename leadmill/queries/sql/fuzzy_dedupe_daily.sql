-- uses: dedupe_survivors, postings_union, normalize_company_names
SELECT seq, scrape_day, run_pos, name, name_key, search_role, site
FROM postings_union
JOIN normalize_company_names USING (seq)
SEMI JOIN dedupe_survivors ON scope = scrape_day::VARCHAR AND place = run_pos
