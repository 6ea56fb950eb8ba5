-- uses: typed
counts AS (
    SELECT 'ride_id' AS variable, 0 AS pos, count(*) FILTER (WHERE ride_id IS NULL) AS n_na FROM typed_rides
    UNION ALL SELECT 'driver_id' AS variable, 1 AS pos, count(*) FILTER (WHERE driver_id IS NULL) AS n_na FROM typed_rides
    UNION ALL SELECT 'city' AS variable, 2 AS pos, count(*) FILTER (WHERE city IS NULL) AS n_na FROM typed_rides
    UNION ALL SELECT 'date' AS variable, 3 AS pos, count(*) FILTER (WHERE date IS NULL) AS n_na FROM typed_rides
    UNION ALL SELECT 'distance_km' AS variable, 4 AS pos, count(*) FILTER (WHERE distance_km IS NULL) AS n_na FROM typed_rides
    UNION ALL SELECT 'duration_min' AS variable, 5 AS pos, count(*) FILTER (WHERE duration_min IS NULL) AS n_na FROM typed_rides
    UNION ALL SELECT 'fare' AS variable, 6 AS pos, count(*) FILTER (WHERE fare IS NULL) AS n_na FROM typed_rides
    UNION ALL SELECT 'rating' AS variable, 7 AS pos, count(*) FILTER (WHERE rating IS NULL) AS n_na FROM typed_rides
    UNION ALL SELECT 'promo_code' AS variable, 8 AS pos, count(*) FILTER (WHERE promo_code IS NULL) AS n_na FROM typed_rides
)
SELECT variable, n_na, CAST(row_number() OVER (ORDER BY n_na DESC, pos) AS INTEGER) AS rank FROM counts
