-- Missing atmosphere measures by cell, date and column.
WITH k AS (
SELECT cell_id, CAST(date AS DATE) AS date, 'temperature_avg_C' AS "column", CASE WHEN temperature_avg_C IS NULL THEN 1 WHEN isnan(temperature_avg_C) THEN 2 WHEN temperature_avg_C = -999 THEN 3 END AS k FROM atmos_daily
  UNION ALL SELECT cell_id, CAST(date AS DATE) AS date, 'temperature_min_C' AS "column", CASE WHEN temperature_min_C IS NULL THEN 1 WHEN isnan(temperature_min_C) THEN 2 WHEN temperature_min_C = -999 THEN 3 END AS k FROM atmos_daily
  UNION ALL SELECT cell_id, CAST(date AS DATE) AS date, 'temperature_max_C' AS "column", CASE WHEN temperature_max_C IS NULL THEN 1 WHEN isnan(temperature_max_C) THEN 2 WHEN temperature_max_C = -999 THEN 3 END AS k FROM atmos_daily
  UNION ALL SELECT cell_id, CAST(date AS DATE) AS date, 'dewpoint_C' AS "column", CASE WHEN dewpoint_C IS NULL THEN 1 WHEN isnan(dewpoint_C) THEN 2 WHEN dewpoint_C = -999 THEN 3 END AS k FROM atmos_daily
  UNION ALL SELECT cell_id, CAST(date AS DATE) AS date, 'dewpoint_max_C' AS "column", CASE WHEN dewpoint_max_C IS NULL THEN 1 WHEN isnan(dewpoint_max_C) THEN 2 WHEN dewpoint_max_C = -999 THEN 3 END AS k FROM atmos_daily
  UNION ALL SELECT cell_id, CAST(date AS DATE) AS date, 'dewpoint_min_C' AS "column", CASE WHEN dewpoint_min_C IS NULL THEN 1 WHEN isnan(dewpoint_min_C) THEN 2 WHEN dewpoint_min_C = -999 THEN 3 END AS k FROM atmos_daily
  UNION ALL SELECT cell_id, CAST(date AS DATE) AS date, 'surface_pressure_hPa' AS "column", CASE WHEN surface_pressure_hPa IS NULL THEN 1 WHEN isnan(surface_pressure_hPa) THEN 2 WHEN surface_pressure_hPa = -999 THEN 3 END AS k FROM atmos_daily
  UNION ALL SELECT cell_id, CAST(date AS DATE) AS date, 'surface_pressure_max_hPa' AS "column", CASE WHEN surface_pressure_max_hPa IS NULL THEN 1 WHEN isnan(surface_pressure_max_hPa) THEN 2 WHEN surface_pressure_max_hPa = -999 THEN 3 END AS k FROM atmos_daily
  UNION ALL SELECT cell_id, CAST(date AS DATE) AS date, 'surface_pressure_min_hPa' AS "column", CASE WHEN surface_pressure_min_hPa IS NULL THEN 1 WHEN isnan(surface_pressure_min_hPa) THEN 2 WHEN surface_pressure_min_hPa = -999 THEN 3 END AS k FROM atmos_daily
  UNION ALL SELECT cell_id, CAST(date AS DATE) AS date, 'u_component_of_wind_10m' AS "column", CASE WHEN u_component_of_wind_10m IS NULL THEN 1 WHEN isnan(u_component_of_wind_10m) THEN 2 WHEN u_component_of_wind_10m = -999 THEN 3 END AS k FROM atmos_daily
  UNION ALL SELECT cell_id, CAST(date AS DATE) AS date, 'v_component_of_wind_10m' AS "column", CASE WHEN v_component_of_wind_10m IS NULL THEN 1 WHEN isnan(v_component_of_wind_10m) THEN 2 WHEN v_component_of_wind_10m = -999 THEN 3 END AS k FROM atmos_daily
  UNION ALL SELECT cell_id, CAST(date AS DATE) AS date, 'wind_speed_ms' AS "column", CASE WHEN wind_speed_ms IS NULL THEN 1 WHEN isnan(wind_speed_ms) THEN 2 WHEN wind_speed_ms = -999 THEN 3 END AS k FROM atmos_daily
)
SELECT cell_id, date, "column", ['null', 'nan', 'sentinel'][min(k)] AS kind FROM k WHERE k IS NOT NULL GROUP BY cell_id, date, "column"
