-- Cell-days present in all three sources.
SELECT cell_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date FROM rain_daily WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL
INTERSECT SELECT cell_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date FROM land_daily WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL
INTERSECT SELECT cell_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date FROM atmos_daily WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL
