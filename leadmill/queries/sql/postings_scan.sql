SELECT * FROM postings WHERE seq IS NOT NULL AND scraped_at IS NOT NULL AND result_pos IS NOT NULL
