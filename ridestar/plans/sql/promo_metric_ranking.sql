-- uses: typed
long AS (
    SELECT 'n_rides' AS metric, promo_code, CAST(n_rides AS DOUBLE) AS value FROM promo_summary_t
    UNION ALL SELECT 'avg_fare' AS metric, promo_code, CAST(avg_fare AS DOUBLE) AS value FROM promo_summary_t
    UNION ALL SELECT 'avg_rating' AS metric, promo_code, CAST(avg_rating AS DOUBLE) AS value FROM promo_summary_t
    UNION ALL SELECT 'total_discount' AS metric, promo_code, CAST(total_discount AS DOUBLE) AS value FROM promo_summary_t
)
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY value ASC NULLS LAST, promo_code = 'NO_PROMO' ASC NULLS LAST, promo_code ASC NULLS LAST) AS INTEGER) AS rank,
       promo_code, value
FROM long
