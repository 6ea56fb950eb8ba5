-- uses: typed
kept AS (
    SELECT f.* FROM fact_t f
    WHERE f.driver_id IN (SELECT driver_id FROM dim_drivers_t) AND f.city IN (SELECT city FROM dim_city_t)
      AND f.promo_code IN (SELECT promo_code FROM dim_promo_t) AND f.date IN (SELECT date FROM dim_date_t)
)
SELECT (SELECT count(*) FROM fact_t) AS n_fact_rows, (SELECT count(*) FROM view_t) AS n_view_rows,
       (SELECT count(*) FROM fact_t) - (SELECT count(*) FROM kept) AS n_fact_rows_lost,
       (SELECT count(*) FROM view_t) - (SELECT count(*) FROM kept) AS n_extra_view_rows
