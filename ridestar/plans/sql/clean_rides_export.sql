-- uses: typed
SELECT ride_id, driver_id, city, date, distance_km, duration_min, fare, rating, promo_code FROM clean_rides
