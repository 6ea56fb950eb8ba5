-- uses: typed
starts AS (
    SELECT Ride_ID AS ride_id, regexp_replace(Start_Time, '^\s+|\s+$', '', 'g') AS clock
    FROM ride_starts
    QUALIFY row_number() OVER (PARTITION BY Ride_ID ORDER BY loaded_at DESC, source_file DESC,
        CASE WHEN clock IN ('', 'NA') THEN NULL ELSE clock END DESC NULLS LAST) = 1
),
hours AS (
    SELECT ride_id, CASE WHEN regexp_full_match(clock, '[0-9]{1,2}:[0-5][0-9]') AND CAST(split_part(clock, ':', 1) AS INTEGER) < 24
                         THEN CAST(split_part(clock, ':', 1) AS INTEGER) END AS hour
    FROM starts
)
SELECT r.city, strftime(r.date, '%a') AS weekday_name, h.hour, count(*) AS n_rides, avg(r.fare) AS avg_fare
FROM latest_rides r
LEFT JOIN hours h USING (ride_id)
GROUP BY ALL
