-- uses: typed
matches AS (
    SELECT r.ride_id AS matched_id, d.*
    FROM latest_rides r
    JOIN typed_drivers d ON r.driver_id = d.driver_id AND CAST(d.loaded_at AS DATE) <= r.date
    QUALIFY row_number() OVER (PARTITION BY r.ride_id ORDER BY
        d.loaded_at DESC, d.source_file DESC, d.name DESC NULLS LAST, d.age DESC NULLS LAST, d.city DESC NULLS LAST, d.experience_years DESC NULLS LAST, d.average_rating DESC NULLS LAST, d.active_status DESC NULLS LAST) = 1
)
SELECT r.ride_id, r.driver_id, r.city AS city_ride, r.date, r.distance_km, r.duration_min, r.fare, r.rating, r.promo_code,
       m.name, m.age, m.city AS city_driver, m.experience_years, m.average_rating, m.active_status, m.loaded_at AS record_loaded_at
FROM latest_rides r
LEFT JOIN matches m ON r.ride_id = m.matched_id
