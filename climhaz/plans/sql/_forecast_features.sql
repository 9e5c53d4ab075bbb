@include(accepted)@,
bl AS (
  SELECT cell_id, variable, x FROM (
    SELECT cell_id, CAST(date AS DATE) AS date, 'sm' AS variable,
           CASE WHEN isnan(volumetric_soil_water_layer_1) OR volumetric_soil_water_layer_1 = -999 THEN NULL ELSE volumetric_soil_water_layer_1 END AS x
    FROM (SELECT DISTINCT * FROM land_daily)
    UNION ALL SELECT cell_id, CAST(date AS DATE), 'ta', CASE WHEN isnan(temperature_avg_C) OR temperature_avg_C = -999 THEN NULL ELSE temperature_avg_C END
    FROM (SELECT DISTINCT * FROM atmos_daily)
    UNION ALL SELECT cell_id, CAST(date AS DATE), 'sp', CASE WHEN isnan(surface_pressure_hPa) OR surface_pressure_hPa = -999 THEN NULL ELSE surface_pressure_hPa END
    FROM (SELECT DISTINCT * FROM atmos_daily)
  ) WHERE x IS NOT NULL AND date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31'
),
cellb AS (
  SELECT cell_id, avg(x) FILTER (WHERE variable = 'sm') AS c_sm_m, stddev_samp(x) FILTER (WHERE variable = 'sm') AS c_sm_s,
         count(x) FILTER (WHERE variable = 'sm') AS c_sm_n,
         avg(x) FILTER (WHERE variable = 'ta') AS c_ta_m, avg(x) FILTER (WHERE variable = 'sp') AS c_sp_m
  FROM bl GROUP BY cell_id
),
poolb AS (
  SELECT avg(x) FILTER (WHERE variable = 'sm') AS p_sm_m, stddev_samp(x) FILTER (WHERE variable = 'sm') AS p_sm_s,
         avg(x) FILTER (WHERE variable = 'ta') AS p_ta_m, avg(x) FILTER (WHERE variable = 'sp') AS p_sp_m
  FROM bl
),
fm AS (
  SELECT d.payload_id, d.cell_id, d.issued_at, d.local_date AS date, precipitation * 1.0 AS rainfall, runoff * 0.001 AS runoff, runoff * 0.001 AS surface_runoff, soil_moisture * 1.0 AS soil_moisture_layer_1, temperature_mean * 1.0 AS temperature_avg, temperature_min * 1.0 AS temperature_min, temperature_max * 1.0 AS temperature_max, dew_point_mean * 1.0 AS dewpoint, dew_point_min * 1.0 AS dewpoint_min, dew_point_max * 1.0 AS dewpoint_max, surface_pressure * 1.0 AS surface_pressure, u_component * 0.2777777777777778 AS u_component, v_component * 0.2777777777777778 AS v_component, wind_speed * 0.2777777777777778 AS wind_speed, evapotranspiration * 0.001 AS total_evaporation,
         CASE WHEN c.c_sm_m IS NOT NULL THEN c.c_sm_m ELSE p.p_sm_m END AS sm_m,
         CASE WHEN c.c_sm_m IS NOT NULL THEN c.c_sm_s ELSE p.p_sm_s END AS sm_s,
         coalesce(c.c_ta_m, p.p_ta_m) AS ta_m, coalesce(c.c_sp_m, p.p_sp_m) AS sp_m
  FROM daily d LEFT JOIN cellb c ON d.cell_id = c.cell_id, poolb p
),
ffeat AS (SELECT payload_id, cell_id, issued_at, date AS local_date,
  coalesce(CAST(rainfall AS DOUBLE), 0.0) AS rainfall,
  coalesce(CAST(sum(rainfall) OVER (PARTITION BY payload_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE), 0.0) AS rainfall_3d,
  coalesce(CAST(sum(rainfall) OVER (PARTITION BY payload_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS DOUBLE), 0.0) AS rainfall_5d,
  coalesce(CAST(sum(rainfall) OVER (PARTITION BY payload_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE), 0.0) AS rainfall_7d,
  coalesce(CAST(sum(rainfall) OVER (PARTITION BY payload_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS DOUBLE), 0.0) AS rainfall_14d,
  coalesce(CAST(runoff AS DOUBLE), 0.0) AS runoff,
  coalesce(CAST(surface_runoff AS DOUBLE), 0.0) AS surface_runoff,
  coalesce(CAST(sum(runoff) OVER (PARTITION BY payload_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE), 0.0) AS runoff_3d,
  coalesce(CAST(sum(runoff) OVER (PARTITION BY payload_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE), 0.0) AS runoff_7d,
  coalesce(CAST(soil_moisture_layer_1 AS DOUBLE), 0.0) AS soil_moisture_layer_1,
  coalesce(CAST(avg(soil_moisture_layer_1) OVER (PARTITION BY payload_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE), 0.0) AS soil_moisture_rolling_7d,
  coalesce(CAST(CASE WHEN sm_s IS NULL OR sm_s = 0 THEN NULL ELSE (soil_moisture_layer_1 - sm_m) / sm_s END AS DOUBLE), 0.0) AS soil_moisture_anomaly,
  coalesce(CAST(temperature_avg AS DOUBLE), 0.0) AS temperature_avg,
  coalesce(CAST(temperature_min AS DOUBLE), 0.0) AS temperature_min,
  coalesce(CAST(temperature_max AS DOUBLE), 0.0) AS temperature_max,
  coalesce(CAST(avg(temperature_avg) OVER (PARTITION BY payload_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE), 0.0) AS rolling_temperature_3d,
  coalesce(CAST(temperature_avg - ta_m AS DOUBLE), 0.0) AS temperature_anomaly,
  coalesce(CAST(dewpoint AS DOUBLE), 0.0) AS dewpoint,
  coalesce(CAST(dewpoint_min AS DOUBLE), 0.0) AS dewpoint_min,
  coalesce(CAST(dewpoint_max AS DOUBLE), 0.0) AS dewpoint_max,
  coalesce(CAST(surface_pressure AS DOUBLE), 0.0) AS surface_pressure,
  coalesce(CAST(surface_pressure - sp_m AS DOUBLE), 0.0) AS pressure_anomaly,
  coalesce(CAST(u_component AS DOUBLE), 0.0) AS u_component,
  coalesce(CAST(v_component AS DOUBLE), 0.0) AS v_component,
  coalesce(CAST(wind_speed AS DOUBLE), 0.0) AS wind_speed,
  coalesce(CAST(total_evaporation AS DOUBLE), 0.0) AS total_evaporation,
  CAST(coalesce(month(date), 0) AS INTEGER) AS month,
  CAST(coalesce(dayofyear(date), 0) AS INTEGER) AS day_of_year,
  CAST(coalesce(CASE WHEN month(date) IN (12, 1, 2) THEN 1 WHEN month(date) IN (3, 4, 5) THEN 2 WHEN month(date) IN (6, 7, 8, 9) THEN 3 ELSE 4 END, 0) AS INTEGER) AS season,
  CAST(coalesce(CASE WHEN month(date) IN (6, 7, 8, 9) THEN 1 ELSE 0 END, 0) AS INTEGER) AS monsoon_indicator,
  coalesce(CAST(lag(rainfall, 1) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS rainfall_lag1,
  coalesce(CAST(lag(rainfall, 2) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS rainfall_lag2,
  coalesce(CAST(lag(rainfall, 3) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS rainfall_lag3,
  coalesce(CAST(lag(runoff, 1) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS runoff_lag1,
  coalesce(CAST(lag(runoff, 2) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS runoff_lag2,
  coalesce(CAST(lag(runoff, 3) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS runoff_lag3,
  coalesce(CAST(lag(temperature_max, 1) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS temperature_max_lag1,
  coalesce(CAST(lag(temperature_max, 2) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS temperature_max_lag2,
  coalesce(CAST(lag(temperature_max, 3) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS temperature_max_lag3,
  coalesce(CAST(lag(surface_pressure, 1) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS surface_pressure_lag1,
  coalesce(CAST(lag(surface_pressure, 2) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS surface_pressure_lag2,
  coalesce(CAST(lag(surface_pressure, 3) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS surface_pressure_lag3,
  coalesce(CAST(lag(soil_moisture_layer_1, 1) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS soil_moisture_layer_1_lag1,
  coalesce(CAST(lag(soil_moisture_layer_1, 2) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS soil_moisture_layer_1_lag2,
  coalesce(CAST(lag(soil_moisture_layer_1, 3) OVER (PARTITION BY payload_id ORDER BY date) AS DOUBLE), 0.0) AS soil_moisture_layer_1_lag3
  FROM fm)
