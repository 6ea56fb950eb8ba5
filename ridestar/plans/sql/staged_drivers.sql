-- uses: typed
SELECT * FROM staged_drivers_t
