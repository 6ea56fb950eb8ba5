-- uses: typed
SELECT city_driver, city_ride, count(*) AS n_rides
FROM enriched
WHERE city_ride IS NOT NULL AND city_driver IS NOT NULL
GROUP BY city_driver, city_ride
