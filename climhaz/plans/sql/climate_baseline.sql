-- Per-cell training mean and sample std of three baseline variables.
WITH l AS (SELECT DISTINCT * FROM land_daily), a AS (SELECT DISTINCT * FROM atmos_daily),
v AS (
  SELECT cell_id, CAST(date AS DATE) AS date, 'volumetric_soil_water_layer_1' AS variable,
         CASE WHEN isnan(volumetric_soil_water_layer_1) OR volumetric_soil_water_layer_1 = -999 THEN NULL ELSE volumetric_soil_water_layer_1 END AS x FROM l
  UNION ALL SELECT cell_id, CAST(date AS DATE), 'temperature_avg_C',
         CASE WHEN isnan(temperature_avg_C) OR temperature_avg_C = -999 THEN NULL ELSE temperature_avg_C END FROM a
  UNION ALL SELECT cell_id, CAST(date AS DATE), 'surface_pressure_hPa',
         CASE WHEN isnan(surface_pressure_hPa) OR surface_pressure_hPa = -999 THEN NULL ELSE surface_pressure_hPa END FROM a
)
SELECT cell_id, variable, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std
FROM v WHERE x IS NOT NULL AND date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31' GROUP BY cell_id, variable
