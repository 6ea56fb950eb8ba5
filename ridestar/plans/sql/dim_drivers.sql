-- uses: typed
SELECT * FROM dim_drivers_t
