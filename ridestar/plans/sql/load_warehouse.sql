-- uses: typed
latest_drivers AS (
    SELECT * FROM typed_drivers
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY
        loaded_at DESC, source_file DESC, name DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST, experience_years DESC NULLS LAST, average_rating DESC NULLS LAST, active_status DESC NULLS LAST) = 1
),
loaded AS (
    SELECT * FROM latest_rides
    WHERE city IS NOT NULL AND date IS NOT NULL AND driver_id IN (SELECT driver_id FROM latest_drivers WHERE name IS NOT NULL)
)
SELECT 'drivers' AS table_name, count(name) AS n_rows, count(*) - count(name) AS n_set_aside FROM latest_drivers
UNION ALL SELECT 'dim_city', count(DISTINCT city), 0 FROM loaded
UNION ALL SELECT 'dim_promo', count(DISTINCT promo_code), 0 FROM loaded
UNION ALL SELECT 'dim_date', count(DISTINCT date), 0 FROM loaded
UNION ALL SELECT 'rides', count(*), (SELECT count(*) FROM latest_rides) - count(*) FROM loaded
