-- uses: typed
closes AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS closing_month FROM clean_rides),
books AS (
    SELECT c.closing_month, r.*
    FROM closes c
    JOIN clean_rides r ON CAST(date_trunc('month', r.loaded_at) AS DATE) <= c.closing_month
    QUALIFY row_number() OVER (PARTITION BY c.closing_month, r.ride_id ORDER BY
        r.loaded_at DESC, r.source_file DESC, r.driver_id DESC NULLS LAST, r.city DESC NULLS LAST, r.date DESC NULLS LAST, r.distance_km DESC NULLS LAST, r.duration_min DESC NULLS LAST, r.fare DESC NULLS LAST, r.rating DESC NULLS LAST, r.promo_code DESC NULLS LAST) = 1
)
SELECT closing_month, CAST(date_trunc('month', date) AS DATE) AS ride_month, count(*) AS n_rides,
       sum(CAST(CAST(fare AS VARCHAR) AS DECIMAL(18,6))) AS total_fare
FROM books
GROUP BY ALL
