-- uses: typed
SELECT 'rides_df' AS table_name, 'driver_id' AS column_name, count(*) FILTER (WHERE driver_id IS NULL) AS n_violations FROM staged_rides_t
UNION ALL SELECT 'drivers', 'name', count(*) FILTER (WHERE name IS NULL) FROM dim_drivers_t
UNION ALL SELECT 'rides', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM fact_t
UNION ALL SELECT 'rides', 'city', count(*) FILTER (WHERE city IS NULL) FROM fact_t
UNION ALL SELECT 'rides', 'promo_code', count(*) FILTER (WHERE promo_code IS NULL) FROM fact_t
UNION ALL SELECT 'rides', 'date', count(*) FILTER (WHERE date IS NULL) FROM fact_t
