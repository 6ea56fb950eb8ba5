-- uses: typed
SELECT * FROM fact_t
