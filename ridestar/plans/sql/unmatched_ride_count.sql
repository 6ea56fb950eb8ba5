-- uses: typed
SELECT count(*) FILTER (WHERE name IS NULL) AS n_unmatched FROM enriched
