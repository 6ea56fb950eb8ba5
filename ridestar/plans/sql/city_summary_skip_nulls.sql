-- uses: typed
SELECT
    city_ride,
    count(*) AS n_rides,
    avg(distance_km) FILTER (WHERE NOT isnan(distance_km)) AS avg_distance,
    avg(duration_min) FILTER (WHERE NOT isnan(duration_min)) AS avg_duration,
    avg(fare) FILTER (WHERE NOT isnan(fare)) AS avg_fare,
    avg(rating) FILTER (WHERE NOT isnan(rating)) AS avg_rating,
    avg(speed_kmh) FILTER (WHERE NOT isnan(speed_kmh)) AS avg_speed,
    avg(revenue_per_min) FILTER (WHERE NOT isnan(revenue_per_min)) AS avg_rev_per_min,
    avg(CAST(long_ride AS DOUBLE)) AS long_ride_share
FROM enriched
GROUP BY city_ride
