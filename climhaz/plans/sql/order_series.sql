-- Each cell's distinct dates numbered from 0.
SELECT cell_id, date, row_number() OVER (PARTITION BY cell_id ORDER BY date) - 1 AS row_index
FROM (SELECT DISTINCT cell_id, CAST(date AS DATE) AS date FROM atmos_daily)
