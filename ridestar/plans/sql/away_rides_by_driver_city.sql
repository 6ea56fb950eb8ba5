-- uses: typed
SELECT
    city_driver,
    count(*) AS n_rides,
    count(*) FILTER (WHERE city_ride <> city_driver) AS n_away,
    count(*) FILTER (WHERE city_ride <> city_driver) / count(*) AS away_share
FROM enriched
WHERE city_ride IS NOT NULL AND city_driver IS NOT NULL
GROUP BY city_driver
