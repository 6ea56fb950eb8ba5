-- uses: typed
SELECT CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week, count(*) AS n_rides,
       CAST(sum(round(CAST(fare AS DOUBLE) * 100)) / 100.0 AS DECIMAL(28,6)) AS total_fare
FROM fact_t WHERE date IS NOT NULL GROUP BY ALL
