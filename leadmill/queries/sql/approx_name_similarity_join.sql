-- uses: key_scores
SELECT * FROM key_scores WHERE score >= 90 AND key_a < key_b
