-- uses: typed
long AS (
    SELECT 'Driver_ID' AS column_name, 0 AS pos, CAST(driver_id AS DOUBLE) AS value FROM typed_drivers
    UNION ALL SELECT 'Age' AS column_name, 1 AS pos, CAST(age AS DOUBLE) AS value FROM typed_drivers
    UNION ALL SELECT 'Experience_Years' AS column_name, 2 AS pos, CAST(experience_years AS DOUBLE) AS value FROM typed_drivers
    UNION ALL SELECT 'Average_Rating' AS column_name, 3 AS pos, CAST(average_rating AS DOUBLE) AS value FROM typed_drivers
)
SELECT column_name, min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS max,
       count(*) FILTER (WHERE value IS NULL) AS n_na
FROM long GROUP BY column_name
