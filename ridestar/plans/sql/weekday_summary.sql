-- uses: typed
SELECT weekday_name, is_weekend, count(*) AS n_rides, count(*) FILTER (WHERE long_ride) AS n_long_rides,
       avg(CAST(fare AS DOUBLE)) AS avg_fare, avg(speed_kmh) AS avg_speed
FROM view_t GROUP BY weekday_name, is_weekend
