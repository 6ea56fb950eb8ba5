-- uses: typed
long AS (
    SELECT 'avg_fare' AS metric, city_ride, CAST(avg_fare AS DOUBLE) AS value FROM city_summary_t
    UNION ALL SELECT 'avg_rating' AS metric, city_ride, CAST(avg_rating AS DOUBLE) AS value FROM city_summary_t
    UNION ALL SELECT 'avg_speed' AS metric, city_ride, CAST(avg_speed AS DOUBLE) AS value FROM city_summary_t
    UNION ALL SELECT 'avg_rev_per_min' AS metric, city_ride, CAST(avg_rev_per_min AS DOUBLE) AS value FROM city_summary_t
    UNION ALL SELECT 'long_ride_share' AS metric, city_ride, CAST(long_ride_share AS DOUBLE) AS value FROM city_summary_t
)
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY value ASC NULLS LAST, city_ride ASC NULLS LAST) AS INTEGER) AS rank,
       city_ride, value
FROM long
