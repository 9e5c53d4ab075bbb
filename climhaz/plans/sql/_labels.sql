d AS (
  SELECT cell_id, CAST(date AS DATE) AS date,
         max(CASE WHEN isnan(temperature_max_C) OR temperature_max_C = -999 THEN NULL
                  ELSE temperature_max_C END) AS t
  FROM atmos_daily GROUP BY 1, 2
),
thr AS (
  SELECT cell_id,
         quantile_cont(t, 0.9) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS th
  FROM d GROUP BY cell_id
),
@include(event_days)@,
lab AS (
  SELECT d.cell_id, d.date,
         CASE WHEN days.date IS NULL THEN 0 ELSE 1 END AS flood,
         CASE WHEN sum(CASE WHEN d.t > thr.th THEN 1 ELSE 0 END)
                   OVER (PARTITION BY d.cell_id ORDER BY d.date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
              THEN 1 ELSE 0 END AS heat
  FROM d JOIN thr ON d.cell_id = thr.cell_id LEFT JOIN (SELECT DISTINCT date FROM days) days ON d.date = days.date
),
labels AS (
  SELECT cell_id, date, flood AS flood_target, heat AS heatwave_target,
         CASE WHEN flood = 1 AND max(heat) OVER (PARTITION BY cell_id ORDER BY date
                                                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 1
              THEN 1 ELSE 0 END AS compound_target
  FROM lab
)
