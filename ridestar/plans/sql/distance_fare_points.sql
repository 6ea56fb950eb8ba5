-- uses: typed
SELECT distance_km, fare, count(*) AS n_points FROM enriched WHERE isfinite(distance_km) AND isfinite(fare) GROUP BY ALL
