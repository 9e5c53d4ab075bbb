@include(features)@,
ff AS (SELECT cell_id, date,
  last_value(rainfall IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rainfall,
  last_value(rainfall_3d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rainfall_3d,
  last_value(rainfall_5d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rainfall_5d,
  last_value(rainfall_7d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rainfall_7d,
  last_value(rainfall_14d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rainfall_14d,
  last_value(runoff IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runoff,
  last_value(surface_runoff IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS surface_runoff,
  last_value(runoff_3d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runoff_3d,
  last_value(runoff_7d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runoff_7d,
  last_value(soil_moisture_layer_1 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS soil_moisture_layer_1,
  last_value(soil_moisture_rolling_7d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS soil_moisture_rolling_7d,
  last_value(soil_moisture_anomaly IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS soil_moisture_anomaly,
  last_value(temperature_avg IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_avg,
  last_value(temperature_min IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_min,
  last_value(temperature_max IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_max,
  last_value(rolling_temperature_3d IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling_temperature_3d,
  last_value(temperature_anomaly IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_anomaly,
  last_value(dewpoint IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dewpoint,
  last_value(dewpoint_min IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dewpoint_min,
  last_value(dewpoint_max IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dewpoint_max,
  last_value(surface_pressure IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS surface_pressure,
  last_value(pressure_anomaly IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pressure_anomaly,
  last_value(u_component IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS u_component,
  last_value(v_component IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_component,
  last_value(wind_speed IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wind_speed,
  last_value(total_evaporation IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_evaporation,
  last_value(month IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month,
  last_value(day_of_year IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS day_of_year,
  last_value(season IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS season,
  last_value(monsoon_indicator IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS monsoon_indicator,
  last_value(rainfall_lag1 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rainfall_lag1,
  last_value(rainfall_lag2 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rainfall_lag2,
  last_value(rainfall_lag3 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rainfall_lag3,
  last_value(runoff_lag1 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runoff_lag1,
  last_value(runoff_lag2 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runoff_lag2,
  last_value(runoff_lag3 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runoff_lag3,
  last_value(temperature_max_lag1 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_max_lag1,
  last_value(temperature_max_lag2 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_max_lag2,
  last_value(temperature_max_lag3 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_max_lag3,
  last_value(surface_pressure_lag1 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS surface_pressure_lag1,
  last_value(surface_pressure_lag2 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS surface_pressure_lag2,
  last_value(surface_pressure_lag3 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS surface_pressure_lag3,
  last_value(soil_moisture_layer_1_lag1 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS soil_moisture_layer_1_lag1,
  last_value(soil_moisture_layer_1_lag2 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS soil_moisture_layer_1_lag2,
  last_value(soil_moisture_layer_1_lag3 IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS soil_moisture_layer_1_lag3
  FROM features),
mm AS (SELECT avg(rainfall) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall, avg(rainfall_3d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_3d, avg(rainfall_5d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_5d, avg(rainfall_7d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_7d, avg(rainfall_14d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_14d, avg(runoff) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_runoff, avg(surface_runoff) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_surface_runoff, avg(runoff_3d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_runoff_3d, avg(runoff_7d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_runoff_7d, avg(soil_moisture_layer_1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_soil_moisture_layer_1, avg(soil_moisture_rolling_7d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_soil_moisture_rolling_7d, avg(soil_moisture_anomaly) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_soil_moisture_anomaly, avg(temperature_avg) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_avg, avg(temperature_min) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_min, avg(temperature_max) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_max, avg(rolling_temperature_3d) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rolling_temperature_3d, avg(temperature_anomaly) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_anomaly, avg(dewpoint) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_dewpoint, avg(dewpoint_min) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_dewpoint_min, avg(dewpoint_max) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_dewpoint_max, avg(surface_pressure) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_surface_pressure, avg(pressure_anomaly) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_pressure_anomaly, avg(u_component) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_u_component, avg(v_component) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_v_component, avg(wind_speed) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_wind_speed, avg(total_evaporation) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_total_evaporation, avg(month) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_month, avg(day_of_year) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_day_of_year, avg(season) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_season, avg(monsoon_indicator) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_monsoon_indicator, avg(rainfall_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_lag1, avg(rainfall_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_lag2, avg(rainfall_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_rainfall_lag3, avg(runoff_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_runoff_lag1, avg(runoff_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_runoff_lag2, avg(runoff_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_runoff_lag3, avg(temperature_max_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_max_lag1, avg(temperature_max_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_max_lag2, avg(temperature_max_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_temperature_max_lag3, avg(surface_pressure_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_surface_pressure_lag1, avg(surface_pressure_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_surface_pressure_lag2, avg(surface_pressure_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_surface_pressure_lag3, avg(soil_moisture_layer_1_lag1) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_soil_moisture_layer_1_lag1, avg(soil_moisture_layer_1_lag2) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_soil_moisture_layer_1_lag2, avg(soil_moisture_layer_1_lag3) FILTER (WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31') AS m_soil_moisture_layer_1_lag3 FROM ff),
imputed AS (SELECT ff.cell_id, ff.date,
  CAST(coalesce(ff.rainfall, mm.m_rainfall) AS DOUBLE) AS rainfall,
  CAST(coalesce(ff.rainfall_3d, mm.m_rainfall_3d) AS DOUBLE) AS rainfall_3d,
  CAST(coalesce(ff.rainfall_5d, mm.m_rainfall_5d) AS DOUBLE) AS rainfall_5d,
  CAST(coalesce(ff.rainfall_7d, mm.m_rainfall_7d) AS DOUBLE) AS rainfall_7d,
  CAST(coalesce(ff.rainfall_14d, mm.m_rainfall_14d) AS DOUBLE) AS rainfall_14d,
  CAST(coalesce(ff.runoff, mm.m_runoff) AS DOUBLE) AS runoff,
  CAST(coalesce(ff.surface_runoff, mm.m_surface_runoff) AS DOUBLE) AS surface_runoff,
  CAST(coalesce(ff.runoff_3d, mm.m_runoff_3d) AS DOUBLE) AS runoff_3d,
  CAST(coalesce(ff.runoff_7d, mm.m_runoff_7d) AS DOUBLE) AS runoff_7d,
  CAST(coalesce(ff.soil_moisture_layer_1, mm.m_soil_moisture_layer_1) AS DOUBLE) AS soil_moisture_layer_1,
  CAST(coalesce(ff.soil_moisture_rolling_7d, mm.m_soil_moisture_rolling_7d) AS DOUBLE) AS soil_moisture_rolling_7d,
  CAST(coalesce(ff.soil_moisture_anomaly, mm.m_soil_moisture_anomaly) AS DOUBLE) AS soil_moisture_anomaly,
  CAST(coalesce(ff.temperature_avg, mm.m_temperature_avg) AS DOUBLE) AS temperature_avg,
  CAST(coalesce(ff.temperature_min, mm.m_temperature_min) AS DOUBLE) AS temperature_min,
  CAST(coalesce(ff.temperature_max, mm.m_temperature_max) AS DOUBLE) AS temperature_max,
  CAST(coalesce(ff.rolling_temperature_3d, mm.m_rolling_temperature_3d) AS DOUBLE) AS rolling_temperature_3d,
  CAST(coalesce(ff.temperature_anomaly, mm.m_temperature_anomaly) AS DOUBLE) AS temperature_anomaly,
  CAST(coalesce(ff.dewpoint, mm.m_dewpoint) AS DOUBLE) AS dewpoint,
  CAST(coalesce(ff.dewpoint_min, mm.m_dewpoint_min) AS DOUBLE) AS dewpoint_min,
  CAST(coalesce(ff.dewpoint_max, mm.m_dewpoint_max) AS DOUBLE) AS dewpoint_max,
  CAST(coalesce(ff.surface_pressure, mm.m_surface_pressure) AS DOUBLE) AS surface_pressure,
  CAST(coalesce(ff.pressure_anomaly, mm.m_pressure_anomaly) AS DOUBLE) AS pressure_anomaly,
  CAST(coalesce(ff.u_component, mm.m_u_component) AS DOUBLE) AS u_component,
  CAST(coalesce(ff.v_component, mm.m_v_component) AS DOUBLE) AS v_component,
  CAST(coalesce(ff.wind_speed, mm.m_wind_speed) AS DOUBLE) AS wind_speed,
  CAST(coalesce(ff.total_evaporation, mm.m_total_evaporation) AS DOUBLE) AS total_evaporation,
  CAST(coalesce(ff.month, mm.m_month) AS INTEGER) AS month,
  CAST(coalesce(ff.day_of_year, mm.m_day_of_year) AS INTEGER) AS day_of_year,
  CAST(coalesce(ff.season, mm.m_season) AS INTEGER) AS season,
  CAST(coalesce(ff.monsoon_indicator, mm.m_monsoon_indicator) AS INTEGER) AS monsoon_indicator,
  CAST(coalesce(ff.rainfall_lag1, mm.m_rainfall_lag1) AS DOUBLE) AS rainfall_lag1,
  CAST(coalesce(ff.rainfall_lag2, mm.m_rainfall_lag2) AS DOUBLE) AS rainfall_lag2,
  CAST(coalesce(ff.rainfall_lag3, mm.m_rainfall_lag3) AS DOUBLE) AS rainfall_lag3,
  CAST(coalesce(ff.runoff_lag1, mm.m_runoff_lag1) AS DOUBLE) AS runoff_lag1,
  CAST(coalesce(ff.runoff_lag2, mm.m_runoff_lag2) AS DOUBLE) AS runoff_lag2,
  CAST(coalesce(ff.runoff_lag3, mm.m_runoff_lag3) AS DOUBLE) AS runoff_lag3,
  CAST(coalesce(ff.temperature_max_lag1, mm.m_temperature_max_lag1) AS DOUBLE) AS temperature_max_lag1,
  CAST(coalesce(ff.temperature_max_lag2, mm.m_temperature_max_lag2) AS DOUBLE) AS temperature_max_lag2,
  CAST(coalesce(ff.temperature_max_lag3, mm.m_temperature_max_lag3) AS DOUBLE) AS temperature_max_lag3,
  CAST(coalesce(ff.surface_pressure_lag1, mm.m_surface_pressure_lag1) AS DOUBLE) AS surface_pressure_lag1,
  CAST(coalesce(ff.surface_pressure_lag2, mm.m_surface_pressure_lag2) AS DOUBLE) AS surface_pressure_lag2,
  CAST(coalesce(ff.surface_pressure_lag3, mm.m_surface_pressure_lag3) AS DOUBLE) AS surface_pressure_lag3,
  CAST(coalesce(ff.soil_moisture_layer_1_lag1, mm.m_soil_moisture_layer_1_lag1) AS DOUBLE) AS soil_moisture_layer_1_lag1,
  CAST(coalesce(ff.soil_moisture_layer_1_lag2, mm.m_soil_moisture_layer_1_lag2) AS DOUBLE) AS soil_moisture_layer_1_lag2,
  CAST(coalesce(ff.soil_moisture_layer_1_lag3, mm.m_soil_moisture_layer_1_lag3) AS DOUBLE) AS soil_moisture_layer_1_lag3
  FROM ff, mm)
