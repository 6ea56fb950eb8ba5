-- uses: typed
latest AS (
    SELECT * FROM clean_rides
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY
        loaded_at DESC, source_file DESC, driver_id DESC NULLS LAST, city DESC NULLS LAST, date DESC NULLS LAST, distance_km DESC NULLS LAST, duration_min DESC NULLS LAST, fare DESC NULLS LAST, rating DESC NULLS LAST, promo_code DESC NULLS LAST) = 1
)
SELECT city, date, count(*) AS n_rides, sum(fare) AS total_fare
FROM latest
GROUP BY city, date
