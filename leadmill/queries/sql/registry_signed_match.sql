-- uses: registry_best_match
SELECT * FROM registry_best_match
