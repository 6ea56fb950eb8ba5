-- uses: typed
SELECT * FROM dim_promo_t
