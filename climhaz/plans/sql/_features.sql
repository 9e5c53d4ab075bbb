@include(aligned)@,
cd AS (SELECT cell_id, date, max(rainfall_mm) AS rainfall, max(runoff_m) AS runoff, max(surface_runoff_m) AS surface_runoff, max(volumetric_soil_water_layer_1) AS soil_moisture_layer_1, max(temperature_avg_C) AS temperature_avg, max(temperature_min_C) AS temperature_min, max(temperature_max_C) AS temperature_max, max(dewpoint_C) AS dewpoint, max(dewpoint_min_C) AS dewpoint_min, max(dewpoint_max_C) AS dewpoint_max, max(surface_pressure_hPa) AS surface_pressure, max(u_component_of_wind_10m) AS u_component, max(v_component_of_wind_10m) AS v_component, max(wind_speed_ms) AS wind_speed, max(total_evaporation_m) AS total_evaporation FROM aligned GROUP BY cell_id, date),
bs AS (SELECT cell_id, avg(soil_moisture_layer_1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS sm_m,
              stddev_samp(soil_moisture_layer_1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS sm_s,
              avg(temperature_avg) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS ta_m, avg(surface_pressure) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS sp_m
       FROM cd GROUP BY cell_id),
cdb AS (SELECT cd.*, bs.sm_m, bs.sm_s, bs.ta_m, bs.sp_m FROM cd JOIN bs ON cd.cell_id = bs.cell_id),
features AS (SELECT cell_id, date,
  CAST(rainfall AS DOUBLE) AS rainfall,
  CAST(sum(rainfall) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rainfall_3d,
  CAST(sum(rainfall) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rainfall_5d,
  CAST(sum(rainfall) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rainfall_7d,
  CAST(sum(rainfall) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rainfall_14d,
  CAST(runoff AS DOUBLE) AS runoff,
  CAST(surface_runoff AS DOUBLE) AS surface_runoff,
  CAST(sum(runoff) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS runoff_3d,
  CAST(sum(runoff) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS runoff_7d,
  CAST(soil_moisture_layer_1 AS DOUBLE) AS soil_moisture_layer_1,
  CAST(avg(soil_moisture_layer_1) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS soil_moisture_rolling_7d,
  CAST(CASE WHEN sm_s IS NULL OR sm_s = 0 THEN NULL ELSE (soil_moisture_layer_1 - sm_m) / sm_s END AS DOUBLE) AS soil_moisture_anomaly,
  CAST(temperature_avg AS DOUBLE) AS temperature_avg,
  CAST(temperature_min AS DOUBLE) AS temperature_min,
  CAST(temperature_max AS DOUBLE) AS temperature_max,
  CAST(avg(temperature_avg) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_temperature_3d,
  CAST(temperature_avg - ta_m AS DOUBLE) AS temperature_anomaly,
  CAST(dewpoint AS DOUBLE) AS dewpoint,
  CAST(dewpoint_min AS DOUBLE) AS dewpoint_min,
  CAST(dewpoint_max AS DOUBLE) AS dewpoint_max,
  CAST(surface_pressure AS DOUBLE) AS surface_pressure,
  CAST(surface_pressure - sp_m AS DOUBLE) AS pressure_anomaly,
  CAST(u_component AS DOUBLE) AS u_component,
  CAST(v_component AS DOUBLE) AS v_component,
  CAST(wind_speed AS DOUBLE) AS wind_speed,
  CAST(total_evaporation AS DOUBLE) AS total_evaporation,
  CAST(month(date) AS INTEGER) AS month,
  CAST(dayofyear(date) AS INTEGER) AS day_of_year,
  CAST(CASE WHEN month(date) IN (12, 1, 2) THEN 1 WHEN month(date) IN (3, 4, 5) THEN 2 WHEN month(date) IN (6, 7, 8, 9) THEN 3 ELSE 4 END AS INTEGER) AS season,
  CAST(CASE WHEN month(date) IN (6, 7, 8, 9) THEN 1 ELSE 0 END AS INTEGER) AS monsoon_indicator,
  CAST(lag(rainfall, 1) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS rainfall_lag1,
  CAST(lag(rainfall, 2) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS rainfall_lag2,
  CAST(lag(rainfall, 3) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS rainfall_lag3,
  CAST(lag(runoff, 1) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS runoff_lag1,
  CAST(lag(runoff, 2) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS runoff_lag2,
  CAST(lag(runoff, 3) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS runoff_lag3,
  CAST(lag(temperature_max, 1) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS temperature_max_lag1,
  CAST(lag(temperature_max, 2) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS temperature_max_lag2,
  CAST(lag(temperature_max, 3) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS temperature_max_lag3,
  CAST(lag(surface_pressure, 1) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS surface_pressure_lag1,
  CAST(lag(surface_pressure, 2) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS surface_pressure_lag2,
  CAST(lag(surface_pressure, 3) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS surface_pressure_lag3,
  CAST(lag(soil_moisture_layer_1, 1) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS soil_moisture_layer_1_lag1,
  CAST(lag(soil_moisture_layer_1, 2) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS soil_moisture_layer_1_lag2,
  CAST(lag(soil_moisture_layer_1, 3) OVER (PARTITION BY cell_id ORDER BY date) AS DOUBLE) AS soil_moisture_layer_1_lag3
  FROM cdb)
