-- uses: typed
SELECT driver_id, name, age, city, experience_years, average_rating, active_status FROM typed_drivers
