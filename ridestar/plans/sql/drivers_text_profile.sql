-- uses: typed
long AS (
    SELECT 'Name' AS column_name, name AS value FROM typed_drivers
    UNION ALL SELECT 'City' AS column_name, city AS value FROM typed_drivers
    UNION ALL SELECT 'Active_Status' AS column_name, active_status AS value FROM typed_drivers
)
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS n_missing,
       1 - count(*) FILTER (WHERE value IS NULL) / count(*) AS complete_rate,
       CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE length(value) = 0) AS n_empty, count(DISTINCT value) AS n_unique,
       count(*) FILTER (WHERE regexp_full_match(value, '\s+')) AS n_whitespace
FROM long GROUP BY column_name
