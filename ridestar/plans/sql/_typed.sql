-- Shared typed reading, clean rides, typed drivers and enriched rows.
WITH
trimmed_rides AS (
    SELECT
        Ride_ID, Driver_ID,
        regexp_replace(City, '^\s+|\s+$', '', 'g') AS t_city,
        regexp_replace(Date, '^\s+|\s+$', '', 'g') AS t_date,
        Distance_km, Duration_min, Fare, Rating,
        regexp_replace(Promo_Code, '^\s+|\s+$', '', 'g') AS t_promo,
        source_file, loaded_at, Date AS raw_date
    FROM trip_log
),
typed_rides AS (
    SELECT
        Ride_ID AS ride_id,
        Driver_ID AS driver_id,
        CASE WHEN t_city IN ('', 'NA') THEN NULL ELSE t_city END AS city,
        CASE WHEN t_date IN ('', 'NA') THEN NULL ELSE t_date END AS date,
        CASE WHEN isnan(Distance_km) THEN NULL ELSE Distance_km END AS distance_km,
        CASE WHEN isnan(Duration_min) THEN NULL ELSE Duration_min END AS duration_min,
        CASE WHEN isnan(Fare) THEN NULL ELSE Fare END AS fare,
        CASE WHEN isnan(Rating) THEN NULL ELSE Rating END AS rating,
        CASE WHEN t_promo IN ('', 'NA') THEN NULL ELSE t_promo END AS promo_code,
        source_file, loaded_at, raw_date
    FROM trimmed_rides
),
clean_rides AS (
    SELECT
        ride_id, driver_id, city,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS date,
        distance_km, duration_min, fare, rating,
        coalesce(promo_code, 'NO_PROMO') AS promo_code,
        source_file, loaded_at, raw_date
    FROM typed_rides
),
trimmed_drivers AS (
    SELECT
        Driver_ID,
        regexp_replace(Name, '^\s+|\s+$', '', 'g') AS t_name,
        Age,
        regexp_replace(City, '^\s+|\s+$', '', 'g') AS t_city,
        Experience_Years, Average_Rating,
        regexp_replace(Active_Status, '^\s+|\s+$', '', 'g') AS t_status,
        source_file, loaded_at
    FROM driver_roster
),
typed_drivers AS (
    SELECT
        Driver_ID AS driver_id,
        CASE WHEN t_name IN ('', 'NA') THEN NULL ELSE t_name END AS name,
        CASE WHEN isnan(Age) THEN NULL ELSE Age END AS age,
        CASE WHEN t_city IN ('', 'NA') THEN NULL ELSE t_city END AS city,
        CASE WHEN isnan(Experience_Years) THEN NULL ELSE Experience_Years END AS experience_years,
        CASE WHEN isnan(Average_Rating) THEN NULL ELSE Average_Rating END AS average_rating,
        CASE WHEN t_status IN ('', 'NA') THEN NULL ELSE t_status END AS active_status,
        source_file, loaded_at
    FROM trimmed_drivers
),
enriched AS (
    SELECT
        r.ride_id, r.driver_id, r.city AS city_ride, r.date, r.distance_km, r.duration_min, r.fare, r.rating,
        r.promo_code, d.name, d.age, d.city AS city_driver, d.experience_years, d.average_rating, d.active_status,
        CASE WHEN r.duration_min = 0 THEN
                CASE WHEN r.distance_km > 0 THEN 'inf'::DOUBLE WHEN r.distance_km < 0 THEN '-inf'::DOUBLE
                     WHEN r.distance_km = 0 THEN 'nan'::DOUBLE END
             ELSE r.distance_km / (r.duration_min / 60) END AS speed_kmh,
        CASE WHEN r.duration_min = 0 THEN
                CASE WHEN r.fare > 0 THEN 'inf'::DOUBLE WHEN r.fare < 0 THEN '-inf'::DOUBLE
                     WHEN r.fare = 0 THEN 'nan'::DOUBLE END
             ELSE r.fare / r.duration_min END AS revenue_per_min,
        r.distance_km > 40 AS long_ride,
        CASE WHEN r.promo_code = 'DISCOUNT10' THEN r.fare / 0.9 - r.fare
             WHEN r.promo_code = 'SAVE20' THEN r.fare / 0.8 - r.fare
             WHEN r.promo_code = 'WELCOME5' THEN 5.0
             ELSE 0.0 END AS discount_amount,
        strftime(r.date, '%a') AS weekday,
        CAST(week(r.date) AS INTEGER) AS week_number
    FROM clean_rides r
    LEFT JOIN typed_drivers d ON r.driver_id = d.driver_id
),
driver_summary AS (
    SELECT
        driver_id, name, age, city_driver, experience_years, average_rating, active_status,
        count(*) AS n_rides,
        CASE WHEN count(fare) = count(*) THEN avg(fare) END AS avg_fare,
        CASE WHEN count(rating) = count(*) THEN avg(rating) END AS avg_rating_rides,
        CASE WHEN count(distance_km) = count(*) THEN avg(distance_km) END AS avg_distance
    FROM enriched
    GROUP BY ALL
),
city_summary_t AS (
    SELECT
        city_ride,
        count(*) AS n_rides,
        CASE WHEN count(distance_km) = count(*) THEN avg(distance_km) END AS avg_distance,
        CASE WHEN count(duration_min) = count(*) THEN avg(duration_min) END AS avg_duration,
        CASE WHEN count(fare) = count(*) THEN avg(fare) END AS avg_fare,
        CASE WHEN count(rating) = count(*) THEN avg(rating) END AS avg_rating,
        CASE WHEN count(speed_kmh) = count(*) THEN avg(speed_kmh) END AS avg_speed,
        CASE WHEN count(revenue_per_min) = count(*) THEN avg(revenue_per_min) END AS avg_rev_per_min,
        CASE WHEN count(long_ride) = count(*) THEN avg(CAST(long_ride AS DOUBLE)) END AS long_ride_share
    FROM enriched
    GROUP BY city_ride
),
promo_summary_t AS (
    SELECT
        promo_code,
        count(*) AS n_rides,
        CASE WHEN count(distance_km) = count(*) THEN avg(distance_km) END AS avg_distance,
        CASE WHEN count(fare) = count(*) THEN avg(fare) END AS avg_fare,
        CASE WHEN count(rating) = count(*) THEN avg(rating) END AS avg_rating,
        CASE WHEN count(discount_amount) = count(*) THEN sum(discount_amount) END AS total_discount
    FROM enriched
    GROUP BY promo_code
),
staged_rides_t AS (
    SELECT
        ride_id, driver_id, city, date,
        CAST(CAST(distance_km AS VARCHAR) AS DECIMAL(18,6)) AS distance_km,
        CAST(CAST(duration_min AS VARCHAR) AS DECIMAL(18,6)) AS duration_min,
        CAST(CAST(fare AS VARCHAR) AS DECIMAL(18,6)) AS fare,
        CAST(CAST(rating AS VARCHAR) AS DECIMAL(18,6)) AS rating,
        promo_code,
        CAST(round(distance_km * 10) AS BIGINT) AS d10,
        CAST(round(duration_min * 10) AS BIGINT) AS t10,
        CAST(round(fare * 100) AS BIGINT) AS f100
    FROM clean_rides
),
staged_drivers_t AS (
    SELECT
        driver_id, name,
        CAST(CAST(age AS VARCHAR) AS DECIMAL(18,6)) AS age,
        city,
        CAST(CAST(experience_years AS VARCHAR) AS DECIMAL(18,6)) AS experience_years,
        CAST(CAST(average_rating AS VARCHAR) AS DECIMAL(18,6)) AS average_rating,
        active_status
    FROM typed_drivers
),
fact_t AS (
    SELECT
        r.ride_id, r.driver_id, r.city, r.promo_code, r.date,
        r.distance_km, r.duration_min, r.fare, r.rating,
        CAST(CASE WHEN r.t10 <> 0 THEN sign(r.d10) * ((12000 * abs(r.d10) + r.t10) // (2 * r.t10)) / 100.0 END AS DECIMAL(10,2)) AS speed_kmh,
        CAST(CASE WHEN r.t10 <> 0 THEN sign(r.f100) * ((2000 * abs(r.f100) + r.t10) // (2 * r.t10)) / 10000.0 END AS DECIMAL(10,4))
            AS revenue_per_min,
        coalesce(r.distance_km > 40, false) AS long_ride,
        CAST(CASE WHEN p.promo_type = 'PERCENTAGE' THEN
                 sign(r.f100) * ((2 * abs(r.f100) * CAST(round(p.discount_percent * 10000) AS BIGINT)
                                  + (10000 - CAST(round(p.discount_percent * 10000) AS BIGINT)))
                                 // (2 * (10000 - CAST(round(p.discount_percent * 10000) AS BIGINT)))) / 100.0
             WHEN p.promo_type = 'FIXED' THEN CAST(p.discount_fixed_amount AS DOUBLE)
             ELSE 0.0 END AS DECIMAL(10,2)) AS discount_amount
    FROM staged_rides_t r
    LEFT JOIN promo_rules p ON r.promo_code = p.promo_code
),
dim_drivers_t AS (SELECT DISTINCT * FROM staged_drivers_t),
dim_city_t AS (
    SELECT c.city, g.state, 'United States' AS country, g.region
    FROM (SELECT DISTINCT city FROM clean_rides WHERE city IS NOT NULL) c
    LEFT JOIN city_regions g ON c.city = g.city
),
dim_promo_t AS (
    SELECT c.promo_code, coalesce(p.promo_type, 'NONE') AS promo_type,
           coalesce(p.discount_percent, 0) AS discount_percent,
           coalesce(CAST(p.discount_fixed_amount AS DECIMAL(18,6)), 0) AS discount_fixed_amount
    FROM (SELECT DISTINCT promo_code FROM clean_rides) c
    LEFT JOIN promo_rules p ON c.promo_code = p.promo_code
),
dim_date_t AS (
    SELECT date,
        CAST(day(date) AS SMALLINT) AS day,
        CAST(month(date) AS SMALLINT) AS month,
        strftime(date, '%b') AS month_name,
        CAST(year(date) AS INTEGER) AS year,
        CAST(quarter(date) AS SMALLINT) AS quarter,
        CAST(week(date) AS SMALLINT) AS week_number,
        strftime(date, '%a') AS weekday_name,
        isodow(date) IN (6, 7) AS is_weekend
    FROM (SELECT DISTINCT date FROM clean_rides WHERE date IS NOT NULL)
),
view_t AS (
    SELECT
        r.ride_id, r.driver_id, d.name AS driver_name, d.age AS driver_age, d.city AS driver_city,
        d.experience_years, d.average_rating AS driver_avg_rating, d.active_status,
        r.city AS ride_city, c.state, c.country, c.region,
        r.promo_code, p.promo_type, p.discount_percent, p.discount_fixed_amount,
        r.date, dd.day, dd.month, dd.month_name, dd.year, dd.quarter, dd.week_number, dd.weekday_name, dd.is_weekend,
        r.distance_km, r.duration_min, r.fare, r.rating AS ride_rating,
        r.speed_kmh, r.revenue_per_min, r.long_ride, r.discount_amount
    FROM fact_t r
    JOIN dim_drivers_t d ON r.driver_id = d.driver_id
    JOIN dim_city_t c ON r.city = c.city
    JOIN dim_promo_t p ON r.promo_code = p.promo_code
    JOIN dim_date_t dd ON r.date = dd.date
),
latest_rides AS (
    SELECT * FROM clean_rides
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY
        loaded_at DESC, source_file DESC, driver_id DESC NULLS LAST, city DESC NULLS LAST, date DESC NULLS LAST, distance_km DESC NULLS LAST, duration_min DESC NULLS LAST, fare DESC NULLS LAST, rating DESC NULLS LAST, promo_code DESC NULLS LAST) = 1
),
