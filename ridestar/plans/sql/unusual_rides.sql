-- uses: typed
-- Values count ten-thousandths, quartiles a quarter of those and fences half of these, so all stay whole numbers.
measured AS (
    SELECT ride_id, city, CAST(round(duration_min * 10) AS BIGINT) AS t10,
           CAST(round(distance_km * 10) AS BIGINT) AS d10, CAST(round(fare * 100) AS BIGINT) AS f100
    FROM latest_rides
),
both_measures AS (
    SELECT ride_id, city, 'speed_kmh' AS measure, CAST(100 * sign(d10) * ((12000 * abs(d10) + t10) // (2 * t10)) AS BIGINT) AS v
    FROM measured WHERE t10 > 0 AND d10 IS NOT NULL
    UNION ALL
    SELECT ride_id, city, 'revenue_per_min', CAST(sign(f100) * ((2000 * abs(f100) + t10) // (2 * t10)) AS BIGINT)
    FROM measured WHERE t10 > 0 AND f100 IS NOT NULL
),
ranked AS (
    SELECT city, measure, v, row_number() OVER (PARTITION BY city, measure ORDER BY v) - 1 AS k,
           count(*) OVER (PARTITION BY city, measure) - 1 AS last
    FROM both_measures
),
quartiles AS (
    SELECT city, measure,
           max(CASE WHEN k = last // 4 THEN v END) * (4 - any_value(last % 4))
             + max(CASE WHEN k = (last + 3) // 4 THEN v END) * any_value(last % 4) AS q1,
           max(CASE WHEN k = 3 * last // 4 THEN v END) * (4 - any_value(3 * last % 4))
             + max(CASE WHEN k = (3 * last + 3) // 4 THEN v END) * any_value(3 * last % 4) AS q3
    FROM ranked
    GROUP BY city, measure
)
SELECT b.ride_id, b.city, b.measure, v / 10000.0 AS value,
       (2 * q1 - 3 * (q3 - q1)) / 80000.0 AS lower_fence, (2 * q3 + 3 * (q3 - q1)) / 80000.0 AS upper_fence
FROM both_measures b
JOIN quartiles q ON b.city IS NOT DISTINCT FROM q.city AND b.measure = q.measure
WHERE 8 * v < 2 * q1 - 3 * (q3 - q1) OR 8 * v > 2 * q3 + 3 * (q3 - q1)
