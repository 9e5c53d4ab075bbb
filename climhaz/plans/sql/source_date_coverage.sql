-- Covered and missing days per source and grid cell over 2000-2018.
WITH s AS (SELECT 'rain_daily' AS source, cell_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date FROM rain_daily
  UNION ALL SELECT 'land_daily' AS source, cell_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date FROM land_daily
  UNION ALL SELECT 'atmos_daily' AS source, cell_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date FROM atmos_daily),
c AS (SELECT source, cell_id, count(DISTINCT date) AS covered FROM s WHERE date BETWEEN DATE '2000-01-01' AND DATE '2018-12-31' GROUP BY 1, 2),
g AS (SELECT src.source, gc.cell_id FROM (SELECT DISTINCT cell_id FROM grid_cells) gc, (VALUES ('rain_daily'), ('land_daily'), ('atmos_daily')) AS src(source))
SELECT g.source, g.cell_id, coalesce(c.covered, 0) AS covered_days, 6940 AS expected_days, 6940 - coalesce(c.covered, 0) AS missing_days
FROM g LEFT JOIN c ON g.source = c.source AND g.cell_id = c.cell_id
