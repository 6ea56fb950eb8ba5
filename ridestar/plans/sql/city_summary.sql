-- uses: typed
SELECT
    city_ride,
    count(*) AS n_rides,
    CASE WHEN count(distance_km) = count(*) THEN avg(distance_km) END AS avg_distance,
    CASE WHEN count(duration_min) = count(*) THEN avg(duration_min) END AS avg_duration,
    CASE WHEN count(fare) = count(*) THEN avg(fare) END AS avg_fare,
    CASE WHEN count(rating) = count(*) THEN avg(rating) END AS avg_rating,
    CASE WHEN count(speed_kmh) = count(*) THEN avg(speed_kmh) END AS avg_speed,
    CASE WHEN count(revenue_per_min) = count(*) THEN avg(revenue_per_min) END AS avg_rev_per_min,
    CASE WHEN count(long_ride) = count(*) THEN avg(CAST(long_ride AS DOUBLE)) END AS long_ride_share
FROM enriched
GROUP BY city_ride
