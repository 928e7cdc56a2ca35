SELECT *
FROM postings
WHERE search_role IN ['data engineer', 'analytics engineer', 'data analyst',
            'AI engineer', 'AI consultant', 'data consultant']
    AND site IN ('linkedin', 'indeed')
    AND country = 'USA'
    AND posted_at > scraped_at - INTERVAL 24 HOURS
    AND posted_at <= scraped_at
