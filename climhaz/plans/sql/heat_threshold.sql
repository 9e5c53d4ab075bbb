-- Per-cell exact 0.9 quantile of clean daily maximum temperature over 2000-2012.
WITH d AS (
  SELECT cell_id, CAST(date AS DATE) AS date,
         max(CASE WHEN isnan(temperature_max_C) OR temperature_max_C = -999 THEN NULL
                  ELSE temperature_max_C END) AS t
  FROM atmos_daily GROUP BY 1, 2
)
SELECT cell_id,
       quantile_cont(t, 0.9) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS threshold,
       count(t) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS n_train
FROM d GROUP BY cell_id
