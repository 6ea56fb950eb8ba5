-- uses: typed
delays AS (
    SELECT date, CAST(timezone('UTC', loaded_at) AS DATE) - date AS days FROM clean_rides
)
SELECT
    CASE WHEN date IS NULL THEN 'no_ride_date'
         WHEN days <= 0 THEN 'same_day'
         WHEN days = 1 THEN 'next_day'
         WHEN days <= 7 THEN '2_to_7_days'
         WHEN days <= 30 THEN '8_to_30_days'
         WHEN days <= 365 THEN '31_to_365_days'
         ELSE 'over_a_year' END AS delay_bucket,
    count(*) AS n_lines,
    max(days) AS max_delay_days
FROM delays
GROUP BY 1
