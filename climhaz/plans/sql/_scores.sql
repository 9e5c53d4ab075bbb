raw AS (SELECT DISTINCT * FROM atmos_daily),
cl AS (
  SELECT cell_id, CAST(date AS DATE) AS date,
         CASE WHEN isnan(temperature_max_C) OR temperature_max_C = -999 THEN NULL ELSE temperature_max_C END AS tmax,
         CASE WHEN isnan(temperature_avg_C) OR temperature_avg_C = -999 THEN NULL ELSE temperature_avg_C END AS tavg,
         CASE WHEN isnan(dewpoint_C) OR dewpoint_C = -999 THEN NULL ELSE dewpoint_C END AS dew
  FROM raw
),
ok AS (SELECT * FROM cl WHERE tmax IS NOT NULL AND tavg IS NOT NULL AND dew IS NOT NULL),
wide AS (
  SELECT cell_id, date, tmax, tavg, dew, CASE WHEN tmax > 35 THEN 1 ELSE 0 END AS y,
         CAST(round(CAST(CAST(least(greatest((tavg - 10) / 30, 0.0), 1.0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS p_a,
         CAST(round(CAST(CAST(least(greatest((dew + 20) / 40, 0.0), 1.0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS p_b
  FROM ok
),
scores AS (
  SELECT cell_id, date, 'a' AS model, p_a AS p, y FROM wide
  UNION ALL SELECT cell_id, date, 'b', p_b, y FROM wide
)
