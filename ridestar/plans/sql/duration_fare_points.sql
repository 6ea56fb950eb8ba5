-- uses: typed
SELECT duration_min, fare, count(*) AS n_points FROM enriched WHERE isfinite(duration_min) AND isfinite(fare) GROUP BY ALL
