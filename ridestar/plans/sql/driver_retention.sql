-- uses: typed
ridden AS (SELECT driver_id, year(date) * 12 + month(date) - 1 AS m FROM latest_rides WHERE driver_id IS NOT NULL AND date IS NOT NULL),
cohorts AS (SELECT driver_id, min(m) AS first FROM ridden GROUP BY driver_id),
sizes AS (SELECT first, count(*) AS cohort_size FROM cohorts GROUP BY first)
SELECT make_date(c.first // 12, c.first % 12 + 1, 1) AS cohort_month, CAST(r.m - c.first AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(DISTINCT r.driver_id) AS n_active,
       count(DISTINCT r.driver_id) / any_value(s.cohort_size) AS retention
FROM ridden r
JOIN cohorts c USING (driver_id)
JOIN sizes s ON s.first = c.first
GROUP BY c.first, r.m
