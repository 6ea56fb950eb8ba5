-- uses: typed
agg AS (SELECT ride_city, promo_type, count(*) AS n_rides, CAST(sum(round(CAST(discount_amount AS DOUBLE) * 100)) / 100.0 AS DECIMAL(20,2)) AS total_discount
         FROM view_t GROUP BY ALL)
SELECT ride_city, promo_type, n_rides, n_rides / sum(n_rides) OVER (PARTITION BY ride_city) AS share, total_discount FROM agg
