-- uses: typed
lines AS (
    SELECT c.distance_km, c.duration_min, c.fare, c.promo_code,
           CAST(round(c.distance_km * 10) AS BIGINT) AS d10,
           CAST(round(c.duration_min * 10) AS BIGINT) AS t10,
           CAST(round(c.fare * 100) AS BIGINT) AS f100,
           p.promo_type,
           CAST(round(p.discount_percent * 10000) AS BIGINT) AS p10000,
           p.discount_fixed_amount
    FROM clean_rides c
    LEFT JOIN promo_rules p ON c.promo_code = p.promo_code
),
pairs AS (
    SELECT
        CASE WHEN duration_min = 0 THEN
                CASE WHEN distance_km > 0 THEN 'inf'::DOUBLE WHEN distance_km < 0 THEN '-inf'::DOUBLE
                     WHEN distance_km = 0 THEN 'nan'::DOUBLE END
             ELSE distance_km / (duration_min / 60) END AS e_speed,
        CASE WHEN t10 <> 0 THEN sign(d10) * ((12000 * abs(d10) + t10) // (2 * t10)) / 100.0 END AS f_speed,
        CASE WHEN duration_min = 0 THEN
                CASE WHEN fare > 0 THEN 'inf'::DOUBLE WHEN fare < 0 THEN '-inf'::DOUBLE
                     WHEN fare = 0 THEN 'nan'::DOUBLE END
             ELSE fare / duration_min END AS e_rev,
        CASE WHEN t10 <> 0 THEN sign(f100) * ((2000 * abs(f100) + t10) // (2 * t10)) / 10000.0 END AS f_rev,
        distance_km > 40 AS e_long,
        coalesce(distance_km > 40, false) AS f_long,
        CASE WHEN promo_code = 'DISCOUNT10' THEN fare / 0.9 - fare
             WHEN promo_code = 'SAVE20' THEN fare / 0.8 - fare
             WHEN promo_code = 'WELCOME5' THEN 5.0
             ELSE 0.0 END AS e_disc,
        CASE WHEN promo_type = 'PERCENTAGE' THEN
                 sign(f100) * ((2 * abs(f100) * p10000 + (10000 - p10000)) // (2 * (10000 - p10000))) / 100.0
             WHEN promo_type = 'FIXED' THEN CAST(discount_fixed_amount AS DOUBLE)
             ELSE 0.0 END AS f_disc
    FROM lines
),
counts AS (
    SELECT 'speed_kmh' AS measure, 1 AS pos, count(*) AS n_rows,
           count(*) FILTER (WHERE e_speed IS NULL AND f_speed IS NULL) AS n_both_null,
           count(*) FILTER (WHERE e_speed IS NOT NULL AND f_speed IS NOT NULL
                              AND abs(e_speed - f_speed) <= 0.005 + 1e-9) AS n_agree
    FROM pairs
    UNION ALL
    SELECT 'revenue_per_min', 2, count(*),
           count(*) FILTER (WHERE e_rev IS NULL AND f_rev IS NULL),
           count(*) FILTER (WHERE e_rev IS NOT NULL AND f_rev IS NOT NULL AND abs(e_rev - f_rev) <= 0.00005 + 1e-9)
    FROM pairs
    UNION ALL
    SELECT 'long_ride', 3, count(*),
           count(*) FILTER (WHERE e_long IS NULL AND f_long IS NULL),
           count(*) FILTER (WHERE e_long IS NOT NULL AND f_long IS NOT NULL AND e_long = f_long)
    FROM pairs
    UNION ALL
    SELECT 'discount_amount', 4, count(*),
           count(*) FILTER (WHERE e_disc IS NULL AND f_disc IS NULL),
           count(*) FILTER (WHERE e_disc IS NOT NULL AND f_disc IS NOT NULL AND abs(e_disc - f_disc) <= 0.005 + 1e-9)
    FROM pairs
)
SELECT measure, n_rows, n_both_null, n_agree, n_rows - n_both_null - n_agree AS n_disagree
FROM counts
