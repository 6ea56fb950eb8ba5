-- uses: typed
long AS (
    SELECT 'Driver_ID' AS column_name, 0 AS pos, CAST(driver_id AS DOUBLE) AS value FROM typed_drivers
    UNION ALL SELECT 'Age' AS column_name, 1 AS pos, CAST(age AS DOUBLE) AS value FROM typed_drivers
    UNION ALL SELECT 'Experience_Years' AS column_name, 2 AS pos, CAST(experience_years AS DOUBLE) AS value FROM typed_drivers
    UNION ALL SELECT 'Average_Rating' AS column_name, 3 AS pos, CAST(average_rating AS DOUBLE) AS value FROM typed_drivers
),
stats AS (
    SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS n_missing, count(*) AS lines,
           avg(value) AS mean, stddev_samp(value) AS sd,
           quantile_cont(value, 0.0) AS p0, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
           quantile_cont(value, 0.75) AS p75, quantile_cont(value, 1.0) AS p100
    FROM long GROUP BY column_name
),
binned AS (
    SELECT l.column_name,
           CASE WHEN s.p100 = s.p0 THEN 0
                ELSE least(4, (5 * (CAST(round(l.value * 100) AS BIGINT) - CAST(round(s.p0 * 100) AS BIGINT)))
                              // (CAST(round(s.p100 * 100) AS BIGINT) - CAST(round(s.p0 * 100) AS BIGINT))) END AS b
    FROM long l JOIN stats s USING (column_name)
    WHERE l.value IS NOT NULL
),
hist AS (
    SELECT column_name, [count(*) FILTER (WHERE b = 0), count(*) FILTER (WHERE b = 1), count(*) FILTER (WHERE b = 2),
                         count(*) FILTER (WHERE b = 3), count(*) FILTER (WHERE b = 4)] AS hist
    FROM binned GROUP BY column_name
)
SELECT s.column_name, s.n_missing, 1 - s.n_missing / s.lines AS complete_rate, s.mean, s.sd,
       s.p0, s.p25, s.p50, s.p75, s.p100, coalesce(h.hist, [0, 0, 0, 0, 0]) AS hist
FROM stats s LEFT JOIN hist h USING (column_name)
