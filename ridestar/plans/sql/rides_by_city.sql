-- uses: typed
SELECT city_ride, count(*) AS n_rides FROM enriched GROUP BY city_ride
