-- uses: typed
SELECT 'rides' AS table_name, 'driver_id' AS column_name,
       count(*) FILTER (WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM dim_drivers_t WHERE driver_id IS NOT NULL)) AS n_violations FROM fact_t
UNION ALL SELECT 'rides', 'city', count(*) FILTER (WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM dim_city_t)) FROM fact_t
UNION ALL SELECT 'rides', 'promo_code', count(*) FILTER (WHERE promo_code IS NOT NULL AND promo_code NOT IN (SELECT promo_code FROM dim_promo_t)) FROM fact_t
UNION ALL SELECT 'rides', 'date', count(*) FILTER (WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM dim_date_t)) FROM fact_t
