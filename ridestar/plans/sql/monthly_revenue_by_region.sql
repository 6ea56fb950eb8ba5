-- uses: typed
SELECT year, month, region, count(*) AS n_rides,
       CAST(sum(round(CAST(fare AS DOUBLE) * 100)) / 100.0 AS DECIMAL(28,6)) AS total_fare,
       CAST(sum(round(CAST(discount_amount AS DOUBLE) * 100)) / 100.0 AS DECIMAL(20,2)) AS total_discount,
       sum(round(CAST(fare AS DOUBLE) * 100)) / 100.0 / count(fare) AS avg_fare
FROM view_t GROUP BY year, month, region
