-- Per-station heatwave days with a 2019-2022 0.9 quantile threshold.
WITH d AS (
  SELECT state, city, latitude, longitude, CAST(date AS DATE) AS date,
         max(CASE WHEN isnan(T2M_MAX) OR T2M_MAX = -999 THEN NULL ELSE T2M_MAX END) AS t2m_max
  FROM station_daily GROUP BY 1, 2, 3, 4, 5
),
t AS (
  SELECT state, city, latitude, longitude,
         quantile_cont(t2m_max, 0.9) FILTER (WHERE date BETWEEN DATE '2019-01-01' AND DATE '2022-12-31') AS threshold
  FROM d GROUP BY 1, 2, 3, 4
)
SELECT d.state, d.city, d.latitude, d.longitude, d.date, d.t2m_max, t.threshold,
       CASE WHEN sum(CASE WHEN d.t2m_max > t.threshold THEN 1 ELSE 0 END)
                 OVER (PARTITION BY d.state, d.city, d.latitude, d.longitude ORDER BY d.date
                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN 1 ELSE 0 END AS heatwave
FROM d JOIN t ON d.state = t.state AND d.city = t.city AND d.latitude = t.latitude AND d.longitude = t.longitude
