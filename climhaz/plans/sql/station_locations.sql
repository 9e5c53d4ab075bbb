-- Distinct stations with their days, rows and date range.
SELECT state, city, latitude, longitude, count(DISTINCT CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS days, count(*) AS rows,
       min(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS first_date, max(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS last_date
FROM station_daily GROUP BY state, city, latitude, longitude
