-- uses: typed
vals AS (
    SELECT n_rides AS x, CAST(round(n_rides * 1) AS BIGINT) AS xi FROM driver_summary WHERE isfinite(n_rides)
),
stats AS (
    SELECT min(x) AS lo, max(x) AS hi, min(xi) AS loi, max(xi) AS hii FROM vals 
),
grid AS (
    SELECT s.lo, s.hi, CAST(g.bin AS INTEGER) AS bin
    FROM stats s, LATERAL (SELECT unnest(range(0, CASE WHEN s.hi = s.lo THEN 1 ELSE 15 END)) AS bin) g
),
binned AS (
    SELECT CASE WHEN s.hii = s.loi THEN 0 ELSE
               least(14, greatest(0, CAST(ceil((2 * 14 * (v.xi - s.loi) - (s.hii - s.loi))
                                                / (2.0 * (s.hii - s.loi))) AS INTEGER))) END AS bin
    FROM vals v JOIN stats s ON true
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT g.bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin - 0.5) * ((g.hi - g.lo) / 14) END AS lower,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin + 0.5) * ((g.hi - g.lo) / 14) END AS upper,
       coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c ON g.bin = c.bin
