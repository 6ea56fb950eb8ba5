-- uses: typed
pts AS (SELECT CAST(distance_km AS DOUBLE) AS x, CAST(fare AS DOUBLE) AS y,
                     coalesce(isfinite(distance_km) AND isfinite(fare), false) AS ok FROM enriched),
fit AS (
    SELECT count(*) FILTER (WHERE ok) AS n,
           regr_slope(y, x) FILTER (WHERE ok) AS s, regr_intercept(y, x) FILTER (WHERE ok) AS i,
           min(x) FILTER (WHERE ok) AS x_min, max(x) FILTER (WHERE ok) AS x_max
    FROM pts 
)
SELECT n,
       CASE WHEN x_max > x_min THEN s END AS slope,
       CASE WHEN x_max > x_min THEN i END AS intercept,
       x_min, x_max,
       CASE WHEN x_max > x_min THEN i + s * x_min END AS y_at_min,
       CASE WHEN x_max > x_min THEN i + s * x_max END AS y_at_max
FROM fit
