-- uses: typed
SELECT * FROM view_t
