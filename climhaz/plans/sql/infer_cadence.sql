-- Modal gap between consecutive distinct dates per gridded series.

SELECT * FROM (
WITH d AS (SELECT DISTINCT cell_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date FROM rain_daily WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL),
g AS (SELECT cell_id, date - lag(date) OVER (PARTITION BY cell_id ORDER BY date) AS gap FROM d),
c AS (SELECT cell_id, gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY cell_id, gap),
m AS (SELECT cell_id, arg_min(gap, (-n, gap)) AS gap FROM c GROUP BY cell_id),
n AS (SELECT cell_id, count(*) AS distinct_dates FROM d GROUP BY cell_id)
SELECT 'rain_daily' AS dataset, n.cell_id, n.distinct_dates, CAST(m.gap AS INTEGER) AS modal_gap_days,
       CASE WHEN m.gap IS NULL THEN 'UNKNOWN' WHEN m.gap = 1 THEN 'Daily' WHEN m.gap BETWEEN 28 AND 31 THEN 'Monthly'
            WHEN m.gap IN (365, 366) THEN 'Yearly' ELSE CAST(m.gap AS VARCHAR) || ' Days' END AS cadence
FROM n LEFT JOIN m ON n.cell_id = m.cell_id)
UNION ALL 
SELECT * FROM (
WITH d AS (SELECT DISTINCT cell_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date FROM land_daily WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL),
g AS (SELECT cell_id, date - lag(date) OVER (PARTITION BY cell_id ORDER BY date) AS gap FROM d),
c AS (SELECT cell_id, gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY cell_id, gap),
m AS (SELECT cell_id, arg_min(gap, (-n, gap)) AS gap FROM c GROUP BY cell_id),
n AS (SELECT cell_id, count(*) AS distinct_dates FROM d GROUP BY cell_id)
SELECT 'land_daily' AS dataset, n.cell_id, n.distinct_dates, CAST(m.gap AS INTEGER) AS modal_gap_days,
       CASE WHEN m.gap IS NULL THEN 'UNKNOWN' WHEN m.gap = 1 THEN 'Daily' WHEN m.gap BETWEEN 28 AND 31 THEN 'Monthly'
            WHEN m.gap IN (365, 366) THEN 'Yearly' ELSE CAST(m.gap AS VARCHAR) || ' Days' END AS cadence
FROM n LEFT JOIN m ON n.cell_id = m.cell_id)
UNION ALL 
SELECT * FROM (
WITH d AS (SELECT DISTINCT cell_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date FROM atmos_daily WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL),
g AS (SELECT cell_id, date - lag(date) OVER (PARTITION BY cell_id ORDER BY date) AS gap FROM d),
c AS (SELECT cell_id, gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY cell_id, gap),
m AS (SELECT cell_id, arg_min(gap, (-n, gap)) AS gap FROM c GROUP BY cell_id),
n AS (SELECT cell_id, count(*) AS distinct_dates FROM d GROUP BY cell_id)
SELECT 'atmos_daily' AS dataset, n.cell_id, n.distinct_dates, CAST(m.gap AS INTEGER) AS modal_gap_days,
       CASE WHEN m.gap IS NULL THEN 'UNKNOWN' WHEN m.gap = 1 THEN 'Daily' WHEN m.gap BETWEEN 28 AND 31 THEN 'Monthly'
            WHEN m.gap IN (365, 366) THEN 'Yearly' ELSE CAST(m.gap AS VARCHAR) || ' Days' END AS cadence
FROM n LEFT JOIN m ON n.cell_id = m.cell_id)
