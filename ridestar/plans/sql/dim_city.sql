-- uses: typed
SELECT * FROM dim_city_t
