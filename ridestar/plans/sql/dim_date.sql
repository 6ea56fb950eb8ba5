-- uses: typed
SELECT * FROM dim_date_t
