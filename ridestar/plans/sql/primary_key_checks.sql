-- uses: typed
SELECT 'drivers_df' AS table_name, 'driver_id' AS column_name, count(*) - count(DISTINCT driver_id) AS n_violations FROM staged_drivers_t
UNION ALL SELECT 'rides_df', 'ride_id', count(*) - count(DISTINCT ride_id) FROM staged_rides_t
UNION ALL SELECT 'drivers', 'driver_id', count(*) - count(DISTINCT driver_id) FROM dim_drivers_t
UNION ALL SELECT 'dim_city', 'city', count(*) - count(DISTINCT city) FROM dim_city_t
UNION ALL SELECT 'dim_promo', 'promo_code', count(*) - count(DISTINCT promo_code) FROM dim_promo_t
UNION ALL SELECT 'dim_date', 'date', count(*) - count(DISTINCT date) FROM dim_date_t
UNION ALL SELECT 'rides', 'ride_id', count(*) - count(DISTINCT ride_id) FROM fact_t
