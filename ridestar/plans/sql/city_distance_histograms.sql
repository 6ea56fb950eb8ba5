-- uses: typed
vals AS (
    SELECT city_ride, distance_km AS x, CAST(round(distance_km * 10) AS BIGINT) AS xi FROM enriched WHERE isfinite(distance_km)
),
stats AS (
    SELECT city_ride, min(x) AS lo, max(x) AS hi, min(xi) AS loi, max(xi) AS hii FROM vals GROUP BY city_ride
),
grid AS (
    SELECT s.city_ride, s.lo, s.hi, CAST(g.bin AS INTEGER) AS bin
    FROM stats s, LATERAL (SELECT unnest(range(0, CASE WHEN s.hi = s.lo THEN 1 ELSE 30 END)) AS bin) g
),
binned AS (
    SELECT v.city_ride, CASE WHEN s.hii = s.loi THEN 0 ELSE
               least(29, greatest(0, CAST(ceil((2 * 29 * (v.xi - s.loi) - (s.hii - s.loi))
                                                / (2.0 * (s.hii - s.loi))) AS INTEGER))) END AS bin
    FROM vals v JOIN stats s ON v.city_ride IS NOT DISTINCT FROM s.city_ride
),
counts AS (SELECT city_ride, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT g.city_ride, g.bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin - 0.5) * ((g.hi - g.lo) / 29) END AS lower,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin + 0.5) * ((g.hi - g.lo) / 29) END AS upper,
       coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c ON g.bin = c.bin AND g.city_ride IS NOT DISTINCT FROM c.city_ride
