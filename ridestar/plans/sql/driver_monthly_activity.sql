-- uses: typed
SELECT driver_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n_rides, sum(fare) AS total_fare, count(DISTINCT date) AS active_days
FROM clean_rides
WHERE date IS NOT NULL
GROUP BY ALL
