-- uses: typed
SELECT * FROM enriched
