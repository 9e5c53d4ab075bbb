-- Date extent of each daily table.
SELECT 'rain_daily' AS dataset, count(*) AS rows, count(try_strptime(date, '%Y-%m-%d')) AS dated_rows, count(DISTINCT CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS distinct_dates, min(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS start_date, max(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS end_date FROM rain_daily
UNION ALL SELECT 'land_daily' AS dataset, count(*) AS rows, count(try_strptime(date, '%Y-%m-%d')) AS dated_rows, count(DISTINCT CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS distinct_dates, min(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS start_date, max(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS end_date FROM land_daily
UNION ALL SELECT 'atmos_daily' AS dataset, count(*) AS rows, count(try_strptime(date, '%Y-%m-%d')) AS dated_rows, count(DISTINCT CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS distinct_dates, min(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS start_date, max(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS end_date FROM atmos_daily
UNION ALL SELECT 'station_daily' AS dataset, count(*) AS rows, count(try_strptime(date, '%Y-%m-%d')) AS dated_rows, count(DISTINCT CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS distinct_dates, min(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS start_date, max(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS end_date FROM station_daily
