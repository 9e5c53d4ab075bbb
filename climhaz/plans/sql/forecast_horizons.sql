-- Forecast days at horizons 0, 1, 3, 5 and 7 days from issue.
WITH @include(forecast_features)@
SELECT payload_id, cell_id, CAST(local_date - CAST(issued_at AS DATE) AS INTEGER) AS horizon_days,
       local_date AS forecast_date, rainfall, rainfall_3d, rainfall_5d, rainfall_7d, rainfall_14d, runoff, surface_runoff, runoff_3d, runoff_7d, soil_moisture_layer_1, soil_moisture_rolling_7d, soil_moisture_anomaly, temperature_avg, temperature_min, temperature_max, rolling_temperature_3d, temperature_anomaly, dewpoint, dewpoint_min, dewpoint_max, surface_pressure, pressure_anomaly, u_component, v_component, wind_speed, total_evaporation, month, day_of_year, season, monsoon_indicator, rainfall_lag1, rainfall_lag2, rainfall_lag3, runoff_lag1, runoff_lag2, runoff_lag3, temperature_max_lag1, temperature_max_lag2, temperature_max_lag3, surface_pressure_lag1, surface_pressure_lag2, surface_pressure_lag3, soil_moisture_layer_1_lag1, soil_moisture_layer_1_lag2, soil_moisture_layer_1_lag3
FROM ffeat WHERE local_date - CAST(issued_at AS DATE) IN (0, 1, 3, 5, 7)
