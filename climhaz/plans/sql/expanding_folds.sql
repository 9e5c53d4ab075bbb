-- Three expanding folds over the distinct training dates.
WITH d AS (SELECT DISTINCT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date FROM atmos_daily
           WHERE CAST(try_strptime(date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2012-12-31'),
p AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos, count(*) OVER () AS n FROM d),
f AS (SELECT p.*, CAST(floor(n / 4) AS BIGINT) AS s, fold FROM p, (VALUES (0), (1), (2)) AS t(fold))
SELECT CAST(fold AS INTEGER) AS fold, date,
       CASE WHEN pos < n - (3 - fold) * s THEN 'train' ELSE 'validation' END AS role
FROM f WHERE pos < n - (3 - fold) * s + s
