-- uses: typed
SELECT active_status, experience_years, avg_rating_rides, count(*) AS n_points FROM driver_summary WHERE isfinite(experience_years) AND isfinite(avg_rating_rides) GROUP BY ALL
