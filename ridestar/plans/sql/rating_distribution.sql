-- uses: typed
SELECT rating, count(*) AS n_rides FROM enriched GROUP BY rating
