-- uses: typed
SELECT * FROM driver_summary
