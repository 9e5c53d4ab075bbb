-- Fourteen previous standardised feature rows per day, within cell and split.
WITH @include(scaled)@, @include(labels)@,
j AS (
  SELECT s.*, l.flood_target, l.heatwave_target, l.compound_target,
         CASE WHEN s.date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31' THEN 'train'
              WHEN s.date BETWEEN DATE '2013-01-01' AND DATE '2015-12-31' THEN 'validation'
              WHEN s.date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' THEN 'test' END AS split
  FROM scaled s JOIN labels l ON s.cell_id = l.cell_id AND s.date = l.date
),
x AS (
  SELECT cell_id, date, split, flood_target, heatwave_target, compound_target,
         list([rainfall, rainfall_3d, rainfall_5d, rainfall_7d, rainfall_14d, runoff, surface_runoff, runoff_3d, runoff_7d, soil_moisture_layer_1, soil_moisture_rolling_7d, soil_moisture_anomaly, temperature_avg, temperature_min, temperature_max, rolling_temperature_3d, temperature_anomaly, dewpoint, dewpoint_min, dewpoint_max, surface_pressure, pressure_anomaly, u_component, v_component, wind_speed, total_evaporation, month, day_of_year, season, monsoon_indicator, rainfall_lag1, rainfall_lag2, rainfall_lag3, runoff_lag1, runoff_lag2, runoff_lag3, temperature_max_lag1, temperature_max_lag2, temperature_max_lag3, surface_pressure_lag1, surface_pressure_lag2, surface_pressure_lag3, soil_moisture_layer_1_lag1, soil_moisture_layer_1_lag2, soil_moisture_layer_1_lag3] ORDER BY date) OVER (PARTITION BY cell_id, split ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS "window"
  FROM j WHERE split IS NOT NULL
)
SELECT cell_id, date, split, "window", flood_target, heatwave_target, compound_target FROM x WHERE len("window") = 14
