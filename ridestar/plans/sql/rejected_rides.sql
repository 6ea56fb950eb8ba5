-- uses: typed
repeated AS (SELECT ride_id FROM clean_rides GROUP BY ride_id HAVING count(*) > 1),
known AS (SELECT DISTINCT driver_id FROM typed_drivers WHERE driver_id IS NOT NULL),
flags AS (
    SELECT c.*,
        c.ride_id IN (SELECT ride_id FROM repeated) AS f_repeated,
        c.driver_id IS NULL AS f_missing_driver,
        c.driver_id IS NOT NULL AND c.driver_id NOT IN (SELECT driver_id FROM known) AS f_unknown,
        c.city IS NULL AS f_city,
        c.date IS NULL AS f_date
    FROM clean_rides c
)
SELECT ride_id, 'repeated_ride_id' AS reason, source_file, loaded_at, raw_date FROM flags WHERE f_repeated
UNION ALL SELECT ride_id, 'missing_driver_id', source_file, loaded_at, raw_date FROM flags WHERE f_missing_driver
UNION ALL SELECT ride_id, 'unknown_driver', source_file, loaded_at, raw_date FROM flags WHERE f_unknown
UNION ALL SELECT ride_id, 'missing_city', source_file, loaded_at, raw_date FROM flags WHERE f_city
UNION ALL SELECT ride_id, 'missing_date', source_file, loaded_at, raw_date FROM flags WHERE f_date
