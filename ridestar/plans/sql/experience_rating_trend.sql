-- uses: typed
pts AS (SELECT active_status, CAST(experience_years AS DOUBLE) AS x, CAST(avg_rating_rides AS DOUBLE) AS y,
                     coalesce(isfinite(experience_years) AND isfinite(avg_rating_rides), false) AS ok FROM driver_summary),
fit AS (
    SELECT active_status, count(*) FILTER (WHERE ok) AS n,
           regr_slope(y, x) FILTER (WHERE ok) AS s, regr_intercept(y, x) FILTER (WHERE ok) AS i,
           min(x) FILTER (WHERE ok) AS x_min, max(x) FILTER (WHERE ok) AS x_max
    FROM pts GROUP BY active_status
)
SELECT active_status, n,
       CASE WHEN x_max > x_min THEN s END AS slope,
       CASE WHEN x_max > x_min THEN i END AS intercept,
       x_min, x_max,
       CASE WHEN x_max > x_min THEN i + s * x_min END AS y_at_min,
       CASE WHEN x_max > x_min THEN i + s * x_max END AS y_at_max
FROM fit
