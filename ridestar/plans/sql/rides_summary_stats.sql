-- uses: typed
long AS (
    SELECT 'Ride_ID' AS column_name, 0 AS pos, CAST(ride_id AS DOUBLE) AS value FROM typed_rides
    UNION ALL SELECT 'Driver_ID' AS column_name, 1 AS pos, CAST(driver_id AS DOUBLE) AS value FROM typed_rides
    UNION ALL SELECT 'Distance_km' AS column_name, 2 AS pos, CAST(distance_km AS DOUBLE) AS value FROM typed_rides
    UNION ALL SELECT 'Duration_min' AS column_name, 3 AS pos, CAST(duration_min AS DOUBLE) AS value FROM typed_rides
    UNION ALL SELECT 'Fare' AS column_name, 4 AS pos, CAST(fare AS DOUBLE) AS value FROM typed_rides
    UNION ALL SELECT 'Rating' AS column_name, 5 AS pos, CAST(rating AS DOUBLE) AS value FROM typed_rides
)
SELECT column_name, min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS max,
       count(*) FILTER (WHERE value IS NULL) AS n_na
FROM long GROUP BY column_name
