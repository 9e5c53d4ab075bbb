-- Forward then backward filled features.
WITH @include(imputed)@,
bf AS (SELECT cell_id, date,
  coalesce(rainfall, first_value(rainfall IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS rainfall,
  coalesce(rainfall_3d, first_value(rainfall_3d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS rainfall_3d,
  coalesce(rainfall_5d, first_value(rainfall_5d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS rainfall_5d,
  coalesce(rainfall_7d, first_value(rainfall_7d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS rainfall_7d,
  coalesce(rainfall_14d, first_value(rainfall_14d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS rainfall_14d,
  coalesce(runoff, first_value(runoff IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS runoff,
  coalesce(surface_runoff, first_value(surface_runoff IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS surface_runoff,
  coalesce(runoff_3d, first_value(runoff_3d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS runoff_3d,
  coalesce(runoff_7d, first_value(runoff_7d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS runoff_7d,
  coalesce(soil_moisture_layer_1, first_value(soil_moisture_layer_1 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS soil_moisture_layer_1,
  coalesce(soil_moisture_rolling_7d, first_value(soil_moisture_rolling_7d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS soil_moisture_rolling_7d,
  coalesce(soil_moisture_anomaly, first_value(soil_moisture_anomaly IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS soil_moisture_anomaly,
  coalesce(temperature_avg, first_value(temperature_avg IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temperature_avg,
  coalesce(temperature_min, first_value(temperature_min IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temperature_min,
  coalesce(temperature_max, first_value(temperature_max IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temperature_max,
  coalesce(rolling_temperature_3d, first_value(rolling_temperature_3d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS rolling_temperature_3d,
  coalesce(temperature_anomaly, first_value(temperature_anomaly IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temperature_anomaly,
  coalesce(dewpoint, first_value(dewpoint IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS dewpoint,
  coalesce(dewpoint_min, first_value(dewpoint_min IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS dewpoint_min,
  coalesce(dewpoint_max, first_value(dewpoint_max IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS dewpoint_max,
  coalesce(surface_pressure, first_value(surface_pressure IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS surface_pressure,
  coalesce(pressure_anomaly, first_value(pressure_anomaly IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS pressure_anomaly,
  coalesce(u_component, first_value(u_component IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS u_component,
  coalesce(v_component, first_value(v_component IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS v_component,
  coalesce(wind_speed, first_value(wind_speed IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS wind_speed,
  coalesce(total_evaporation, first_value(total_evaporation IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS total_evaporation,
  coalesce(month, first_value(month IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS month,
  coalesce(day_of_year, first_value(day_of_year IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS day_of_year,
  coalesce(season, first_value(season IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS season,
  coalesce(monsoon_indicator, first_value(monsoon_indicator IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS monsoon_indicator,
  coalesce(rainfall_lag1, first_value(rainfall_lag1 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS rainfall_lag1,
  coalesce(rainfall_lag2, first_value(rainfall_lag2 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS rainfall_lag2,
  coalesce(rainfall_lag3, first_value(rainfall_lag3 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS rainfall_lag3,
  coalesce(runoff_lag1, first_value(runoff_lag1 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS runoff_lag1,
  coalesce(runoff_lag2, first_value(runoff_lag2 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS runoff_lag2,
  coalesce(runoff_lag3, first_value(runoff_lag3 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS runoff_lag3,
  coalesce(temperature_max_lag1, first_value(temperature_max_lag1 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temperature_max_lag1,
  coalesce(temperature_max_lag2, first_value(temperature_max_lag2 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temperature_max_lag2,
  coalesce(temperature_max_lag3, first_value(temperature_max_lag3 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temperature_max_lag3,
  coalesce(surface_pressure_lag1, first_value(surface_pressure_lag1 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS surface_pressure_lag1,
  coalesce(surface_pressure_lag2, first_value(surface_pressure_lag2 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS surface_pressure_lag2,
  coalesce(surface_pressure_lag3, first_value(surface_pressure_lag3 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS surface_pressure_lag3,
  coalesce(soil_moisture_layer_1_lag1, first_value(soil_moisture_layer_1_lag1 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS soil_moisture_layer_1_lag1,
  coalesce(soil_moisture_layer_1_lag2, first_value(soil_moisture_layer_1_lag2 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS soil_moisture_layer_1_lag2,
  coalesce(soil_moisture_layer_1_lag3, first_value(soil_moisture_layer_1_lag3 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS soil_moisture_layer_1_lag3
  FROM ff)
SELECT * FROM bf
