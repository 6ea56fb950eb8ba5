-- uses: typed
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY CASE WHEN isnan(avg_fare) THEN NULL ELSE avg_fare END DESC NULLS LAST,
                driver_id ASC NULLS LAST, average_rating ASC NULLS LAST, active_status ASC NULLS LAST,
                name ASC NULLS LAST, age ASC NULLS LAST, city_driver ASC NULLS LAST,
                experience_years ASC NULLS LAST) AS INTEGER) AS rank,
           driver_id, name, avg_fare, n_rides
    FROM driver_summary
)
SELECT * FROM ranked WHERE rank <= 10
