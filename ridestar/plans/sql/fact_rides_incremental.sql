-- uses: typed
latest AS (
    SELECT * FROM clean_rides
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY
        loaded_at DESC, source_file DESC, driver_id DESC NULLS LAST, city DESC NULLS LAST, promo_code DESC NULLS LAST, date DESC NULLS LAST, distance_km DESC NULLS LAST, duration_min DESC NULLS LAST, fare DESC NULLS LAST, rating DESC NULLS LAST) = 1
),
staged AS (
    SELECT
        ride_id, driver_id, city, date, promo_code,
        CAST(CAST(distance_km AS VARCHAR) AS DECIMAL(18,6)) AS distance_km,
        CAST(CAST(duration_min AS VARCHAR) AS DECIMAL(18,6)) AS duration_min,
        CAST(CAST(fare AS VARCHAR) AS DECIMAL(18,6)) AS fare,
        CAST(CAST(rating AS VARCHAR) AS DECIMAL(18,6)) AS rating,
        CAST(round(distance_km * 10) AS BIGINT) AS d10,
        CAST(round(duration_min * 10) AS BIGINT) AS t10,
        CAST(round(fare * 100) AS BIGINT) AS f100
    FROM latest
)
SELECT
    r.ride_id, r.driver_id, r.city, r.promo_code, r.date,
    r.distance_km, r.duration_min, r.fare, r.rating,
    CAST(CASE WHEN r.t10 <> 0 THEN sign(r.d10) * ((12000 * abs(r.d10) + r.t10) // (2 * r.t10)) / 100.0 END AS DECIMAL(10,2)) AS speed_kmh,
    CAST(CASE WHEN r.t10 <> 0 THEN sign(r.f100) * ((2000 * abs(r.f100) + r.t10) // (2 * r.t10)) / 10000.0 END AS DECIMAL(10,4))
        AS revenue_per_min,
    coalesce(r.distance_km > 40, false) AS long_ride,
    CAST(CASE WHEN p.promo_type = 'PERCENTAGE' THEN
             sign(r.f100) * ((2 * abs(r.f100) * CAST(round(p.discount_percent * 10000) AS BIGINT)
                              + (10000 - CAST(round(p.discount_percent * 10000) AS BIGINT)))
                             // (2 * (10000 - CAST(round(p.discount_percent * 10000) AS BIGINT)))) / 100.0
         WHEN p.promo_type = 'FIXED' THEN CAST(p.discount_fixed_amount AS DOUBLE)
         ELSE 0.0 END AS DECIMAL(10,2)) AS discount_amount
FROM staged r
LEFT JOIN promo_rules p ON r.promo_code = p.promo_code
