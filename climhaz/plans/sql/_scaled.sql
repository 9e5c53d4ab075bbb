@include(imputed)@,
sc AS (SELECT avg(rainfall) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall, stddev_pop(rainfall) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_rainfall, avg(rainfall_3d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_3d, stddev_pop(rainfall_3d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_rainfall_3d, avg(rainfall_5d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_5d, stddev_pop(rainfall_5d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_rainfall_5d, avg(rainfall_7d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_7d, stddev_pop(rainfall_7d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_rainfall_7d, avg(rainfall_14d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_14d, stddev_pop(rainfall_14d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_rainfall_14d, avg(runoff) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_runoff, stddev_pop(runoff) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_runoff, avg(surface_runoff) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_surface_runoff, stddev_pop(surface_runoff) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_surface_runoff, avg(runoff_3d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_runoff_3d, stddev_pop(runoff_3d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_runoff_3d, avg(runoff_7d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_runoff_7d, stddev_pop(runoff_7d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_runoff_7d, avg(soil_moisture_layer_1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_soil_moisture_layer_1, stddev_pop(soil_moisture_layer_1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_soil_moisture_layer_1, avg(soil_moisture_rolling_7d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_soil_moisture_rolling_7d, stddev_pop(soil_moisture_rolling_7d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_soil_moisture_rolling_7d, avg(soil_moisture_anomaly) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_soil_moisture_anomaly, stddev_pop(soil_moisture_anomaly) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_soil_moisture_anomaly, avg(temperature_avg) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_avg, stddev_pop(temperature_avg) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_temperature_avg, avg(temperature_min) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_min, stddev_pop(temperature_min) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_temperature_min, avg(temperature_max) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_max, stddev_pop(temperature_max) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_temperature_max, avg(rolling_temperature_3d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rolling_temperature_3d, stddev_pop(rolling_temperature_3d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_rolling_temperature_3d, avg(temperature_anomaly) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_anomaly, stddev_pop(temperature_anomaly) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_temperature_anomaly, avg(dewpoint) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_dewpoint, stddev_pop(dewpoint) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_dewpoint, avg(dewpoint_min) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_dewpoint_min, stddev_pop(dewpoint_min) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_dewpoint_min, avg(dewpoint_max) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_dewpoint_max, stddev_pop(dewpoint_max) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_dewpoint_max, avg(surface_pressure) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_surface_pressure, stddev_pop(surface_pressure) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_surface_pressure, avg(pressure_anomaly) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_pressure_anomaly, stddev_pop(pressure_anomaly) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_pressure_anomaly, avg(u_component) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_u_component, stddev_pop(u_component) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_u_component, avg(v_component) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_v_component, stddev_pop(v_component) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_v_component, avg(wind_speed) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_wind_speed, stddev_pop(wind_speed) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_wind_speed, avg(total_evaporation) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_total_evaporation, stddev_pop(total_evaporation) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_total_evaporation, avg(month) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_month, stddev_pop(month) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_month, avg(day_of_year) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_day_of_year, stddev_pop(day_of_year) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_day_of_year, avg(season) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_season, stddev_pop(season) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_season, avg(monsoon_indicator) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_monsoon_indicator, stddev_pop(monsoon_indicator) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_monsoon_indicator, avg(rainfall_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_lag1, stddev_pop(rainfall_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_rainfall_lag1, avg(rainfall_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_lag2, stddev_pop(rainfall_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_rainfall_lag2, avg(rainfall_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_lag3, stddev_pop(rainfall_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_rainfall_lag3, avg(runoff_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_runoff_lag1, stddev_pop(runoff_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_runoff_lag1, avg(runoff_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_runoff_lag2, stddev_pop(runoff_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_runoff_lag2, avg(runoff_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_runoff_lag3, stddev_pop(runoff_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_runoff_lag3, avg(temperature_max_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_max_lag1, stddev_pop(temperature_max_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_temperature_max_lag1, avg(temperature_max_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_max_lag2, stddev_pop(temperature_max_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_temperature_max_lag2, avg(temperature_max_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_max_lag3, stddev_pop(temperature_max_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_temperature_max_lag3, avg(surface_pressure_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_surface_pressure_lag1, stddev_pop(surface_pressure_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_surface_pressure_lag1, avg(surface_pressure_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_surface_pressure_lag2, stddev_pop(surface_pressure_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_surface_pressure_lag2, avg(surface_pressure_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_surface_pressure_lag3, stddev_pop(surface_pressure_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_surface_pressure_lag3, avg(soil_moisture_layer_1_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_soil_moisture_layer_1_lag1, stddev_pop(soil_moisture_layer_1_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_soil_moisture_layer_1_lag1, avg(soil_moisture_layer_1_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_soil_moisture_layer_1_lag2, stddev_pop(soil_moisture_layer_1_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_soil_moisture_layer_1_lag2, avg(soil_moisture_layer_1_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_soil_moisture_layer_1_lag3, stddev_pop(soil_moisture_layer_1_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS s_soil_moisture_layer_1_lag3 FROM imputed),
scaled AS (SELECT cell_id, date,
  CASE WHEN s_rainfall = 0 THEN rainfall - m_rainfall ELSE (rainfall - m_rainfall) / s_rainfall END AS rainfall,
  CASE WHEN s_rainfall_3d = 0 THEN rainfall_3d - m_rainfall_3d ELSE (rainfall_3d - m_rainfall_3d) / s_rainfall_3d END AS rainfall_3d,
  CASE WHEN s_rainfall_5d = 0 THEN rainfall_5d - m_rainfall_5d ELSE (rainfall_5d - m_rainfall_5d) / s_rainfall_5d END AS rainfall_5d,
  CASE WHEN s_rainfall_7d = 0 THEN rainfall_7d - m_rainfall_7d ELSE (rainfall_7d - m_rainfall_7d) / s_rainfall_7d END AS rainfall_7d,
  CASE WHEN s_rainfall_14d = 0 THEN rainfall_14d - m_rainfall_14d ELSE (rainfall_14d - m_rainfall_14d) / s_rainfall_14d END AS rainfall_14d,
  CASE WHEN s_runoff = 0 THEN runoff - m_runoff ELSE (runoff - m_runoff) / s_runoff END AS runoff,
  CASE WHEN s_surface_runoff = 0 THEN surface_runoff - m_surface_runoff ELSE (surface_runoff - m_surface_runoff) / s_surface_runoff END AS surface_runoff,
  CASE WHEN s_runoff_3d = 0 THEN runoff_3d - m_runoff_3d ELSE (runoff_3d - m_runoff_3d) / s_runoff_3d END AS runoff_3d,
  CASE WHEN s_runoff_7d = 0 THEN runoff_7d - m_runoff_7d ELSE (runoff_7d - m_runoff_7d) / s_runoff_7d END AS runoff_7d,
  CASE WHEN s_soil_moisture_layer_1 = 0 THEN soil_moisture_layer_1 - m_soil_moisture_layer_1 ELSE (soil_moisture_layer_1 - m_soil_moisture_layer_1) / s_soil_moisture_layer_1 END AS soil_moisture_layer_1,
  CASE WHEN s_soil_moisture_rolling_7d = 0 THEN soil_moisture_rolling_7d - m_soil_moisture_rolling_7d ELSE (soil_moisture_rolling_7d - m_soil_moisture_rolling_7d) / s_soil_moisture_rolling_7d END AS soil_moisture_rolling_7d,
  CASE WHEN s_soil_moisture_anomaly = 0 THEN soil_moisture_anomaly - m_soil_moisture_anomaly ELSE (soil_moisture_anomaly - m_soil_moisture_anomaly) / s_soil_moisture_anomaly END AS soil_moisture_anomaly,
  CASE WHEN s_temperature_avg = 0 THEN temperature_avg - m_temperature_avg ELSE (temperature_avg - m_temperature_avg) / s_temperature_avg END AS temperature_avg,
  CASE WHEN s_temperature_min = 0 THEN temperature_min - m_temperature_min ELSE (temperature_min - m_temperature_min) / s_temperature_min END AS temperature_min,
  CASE WHEN s_temperature_max = 0 THEN temperature_max - m_temperature_max ELSE (temperature_max - m_temperature_max) / s_temperature_max END AS temperature_max,
  CASE WHEN s_rolling_temperature_3d = 0 THEN rolling_temperature_3d - m_rolling_temperature_3d ELSE (rolling_temperature_3d - m_rolling_temperature_3d) / s_rolling_temperature_3d END AS rolling_temperature_3d,
  CASE WHEN s_temperature_anomaly = 0 THEN temperature_anomaly - m_temperature_anomaly ELSE (temperature_anomaly - m_temperature_anomaly) / s_temperature_anomaly END AS temperature_anomaly,
  CASE WHEN s_dewpoint = 0 THEN dewpoint - m_dewpoint ELSE (dewpoint - m_dewpoint) / s_dewpoint END AS dewpoint,
  CASE WHEN s_dewpoint_min = 0 THEN dewpoint_min - m_dewpoint_min ELSE (dewpoint_min - m_dewpoint_min) / s_dewpoint_min END AS dewpoint_min,
  CASE WHEN s_dewpoint_max = 0 THEN dewpoint_max - m_dewpoint_max ELSE (dewpoint_max - m_dewpoint_max) / s_dewpoint_max END AS dewpoint_max,
  CASE WHEN s_surface_pressure = 0 THEN surface_pressure - m_surface_pressure ELSE (surface_pressure - m_surface_pressure) / s_surface_pressure END AS surface_pressure,
  CASE WHEN s_pressure_anomaly = 0 THEN pressure_anomaly - m_pressure_anomaly ELSE (pressure_anomaly - m_pressure_anomaly) / s_pressure_anomaly END AS pressure_anomaly,
  CASE WHEN s_u_component = 0 THEN u_component - m_u_component ELSE (u_component - m_u_component) / s_u_component END AS u_component,
  CASE WHEN s_v_component = 0 THEN v_component - m_v_component ELSE (v_component - m_v_component) / s_v_component END AS v_component,
  CASE WHEN s_wind_speed = 0 THEN wind_speed - m_wind_speed ELSE (wind_speed - m_wind_speed) / s_wind_speed END AS wind_speed,
  CASE WHEN s_total_evaporation = 0 THEN total_evaporation - m_total_evaporation ELSE (total_evaporation - m_total_evaporation) / s_total_evaporation END AS total_evaporation,
  CASE WHEN s_month = 0 THEN month - m_month ELSE (month - m_month) / s_month END AS month,
  CASE WHEN s_day_of_year = 0 THEN day_of_year - m_day_of_year ELSE (day_of_year - m_day_of_year) / s_day_of_year END AS day_of_year,
  CASE WHEN s_season = 0 THEN season - m_season ELSE (season - m_season) / s_season END AS season,
  CASE WHEN s_monsoon_indicator = 0 THEN monsoon_indicator - m_monsoon_indicator ELSE (monsoon_indicator - m_monsoon_indicator) / s_monsoon_indicator END AS monsoon_indicator,
  CASE WHEN s_rainfall_lag1 = 0 THEN rainfall_lag1 - m_rainfall_lag1 ELSE (rainfall_lag1 - m_rainfall_lag1) / s_rainfall_lag1 END AS rainfall_lag1,
  CASE WHEN s_rainfall_lag2 = 0 THEN rainfall_lag2 - m_rainfall_lag2 ELSE (rainfall_lag2 - m_rainfall_lag2) / s_rainfall_lag2 END AS rainfall_lag2,
  CASE WHEN s_rainfall_lag3 = 0 THEN rainfall_lag3 - m_rainfall_lag3 ELSE (rainfall_lag3 - m_rainfall_lag3) / s_rainfall_lag3 END AS rainfall_lag3,
  CASE WHEN s_runoff_lag1 = 0 THEN runoff_lag1 - m_runoff_lag1 ELSE (runoff_lag1 - m_runoff_lag1) / s_runoff_lag1 END AS runoff_lag1,
  CASE WHEN s_runoff_lag2 = 0 THEN runoff_lag2 - m_runoff_lag2 ELSE (runoff_lag2 - m_runoff_lag2) / s_runoff_lag2 END AS runoff_lag2,
  CASE WHEN s_runoff_lag3 = 0 THEN runoff_lag3 - m_runoff_lag3 ELSE (runoff_lag3 - m_runoff_lag3) / s_runoff_lag3 END AS runoff_lag3,
  CASE WHEN s_temperature_max_lag1 = 0 THEN temperature_max_lag1 - m_temperature_max_lag1 ELSE (temperature_max_lag1 - m_temperature_max_lag1) / s_temperature_max_lag1 END AS temperature_max_lag1,
  CASE WHEN s_temperature_max_lag2 = 0 THEN temperature_max_lag2 - m_temperature_max_lag2 ELSE (temperature_max_lag2 - m_temperature_max_lag2) / s_temperature_max_lag2 END AS temperature_max_lag2,
  CASE WHEN s_temperature_max_lag3 = 0 THEN temperature_max_lag3 - m_temperature_max_lag3 ELSE (temperature_max_lag3 - m_temperature_max_lag3) / s_temperature_max_lag3 END AS temperature_max_lag3,
  CASE WHEN s_surface_pressure_lag1 = 0 THEN surface_pressure_lag1 - m_surface_pressure_lag1 ELSE (surface_pressure_lag1 - m_surface_pressure_lag1) / s_surface_pressure_lag1 END AS surface_pressure_lag1,
  CASE WHEN s_surface_pressure_lag2 = 0 THEN surface_pressure_lag2 - m_surface_pressure_lag2 ELSE (surface_pressure_lag2 - m_surface_pressure_lag2) / s_surface_pressure_lag2 END AS surface_pressure_lag2,
  CASE WHEN s_surface_pressure_lag3 = 0 THEN surface_pressure_lag3 - m_surface_pressure_lag3 ELSE (surface_pressure_lag3 - m_surface_pressure_lag3) / s_surface_pressure_lag3 END AS surface_pressure_lag3,
  CASE WHEN s_soil_moisture_layer_1_lag1 = 0 THEN soil_moisture_layer_1_lag1 - m_soil_moisture_layer_1_lag1 ELSE (soil_moisture_layer_1_lag1 - m_soil_moisture_layer_1_lag1) / s_soil_moisture_layer_1_lag1 END AS soil_moisture_layer_1_lag1,
  CASE WHEN s_soil_moisture_layer_1_lag2 = 0 THEN soil_moisture_layer_1_lag2 - m_soil_moisture_layer_1_lag2 ELSE (soil_moisture_layer_1_lag2 - m_soil_moisture_layer_1_lag2) / s_soil_moisture_layer_1_lag2 END AS soil_moisture_layer_1_lag2,
  CASE WHEN s_soil_moisture_layer_1_lag3 = 0 THEN soil_moisture_layer_1_lag3 - m_soil_moisture_layer_1_lag3 ELSE (soil_moisture_layer_1_lag3 - m_soil_moisture_layer_1_lag3) / s_soil_moisture_layer_1_lag3 END AS soil_moisture_layer_1_lag3
  FROM imputed, sc)
