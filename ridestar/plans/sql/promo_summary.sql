-- uses: typed
SELECT
    promo_code,
    count(*) AS n_rides,
    CASE WHEN count(distance_km) = count(*) THEN avg(distance_km) END AS avg_distance,
    CASE WHEN count(fare) = count(*) THEN avg(fare) END AS avg_fare,
    CASE WHEN count(rating) = count(*) THEN avg(rating) END AS avg_rating,
    CASE WHEN count(discount_amount) = count(*) THEN sum(discount_amount) END AS total_discount
FROM enriched
GROUP BY promo_code
