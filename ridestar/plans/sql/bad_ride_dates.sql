-- uses: typed
SELECT date AS date_text, count(*) AS n_lines
FROM typed_rides
WHERE date IS NOT NULL
  AND NOT coalesce(regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND try_strptime(date, '%m/%d/%Y') IS NOT NULL, false)
GROUP BY date
