-- uses: typed
latest AS (
    SELECT * FROM typed_drivers
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY
        loaded_at DESC, source_file DESC, name DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST, experience_years DESC NULLS LAST, average_rating DESC NULLS LAST, active_status DESC NULLS LAST) = 1
)
SELECT driver_id, name, age, city, experience_years, average_rating, active_status, loaded_at
FROM latest
