@include(features)@,
lf AS (SELECT row_number() OVER () AS rid, * FROM features),
lng AS (UNPIVOT (SELECT rid, CAST(rainfall AS DOUBLE) AS rainfall, CAST(rainfall_3d AS DOUBLE) AS rainfall_3d, CAST(rainfall_5d AS DOUBLE) AS rainfall_5d, CAST(rainfall_7d AS DOUBLE) AS rainfall_7d, CAST(rainfall_14d AS DOUBLE) AS rainfall_14d, CAST(runoff AS DOUBLE) AS runoff, CAST(surface_runoff AS DOUBLE) AS surface_runoff, CAST(runoff_3d AS DOUBLE) AS runoff_3d, CAST(runoff_7d AS DOUBLE) AS runoff_7d, CAST(soil_moisture_layer_1 AS DOUBLE) AS soil_moisture_layer_1, CAST(soil_moisture_rolling_7d AS DOUBLE) AS soil_moisture_rolling_7d, CAST(soil_moisture_anomaly AS DOUBLE) AS soil_moisture_anomaly, CAST(temperature_avg AS DOUBLE) AS temperature_avg, CAST(temperature_min AS DOUBLE) AS temperature_min, CAST(temperature_max AS DOUBLE) AS temperature_max, CAST(rolling_temperature_3d AS DOUBLE) AS rolling_temperature_3d, CAST(temperature_anomaly AS DOUBLE) AS temperature_anomaly, CAST(dewpoint AS DOUBLE) AS dewpoint, CAST(dewpoint_min AS DOUBLE) AS dewpoint_min, CAST(dewpoint_max AS DOUBLE) AS dewpoint_max, CAST(surface_pressure AS DOUBLE) AS surface_pressure, CAST(pressure_anomaly AS DOUBLE) AS pressure_anomaly, CAST(u_component AS DOUBLE) AS u_component, CAST(v_component AS DOUBLE) AS v_component, CAST(wind_speed AS DOUBLE) AS wind_speed, CAST(total_evaporation AS DOUBLE) AS total_evaporation, CAST(month AS DOUBLE) AS month, CAST(day_of_year AS DOUBLE) AS day_of_year, CAST(season AS DOUBLE) AS season, CAST(monsoon_indicator AS DOUBLE) AS monsoon_indicator, CAST(rainfall_lag1 AS DOUBLE) AS rainfall_lag1, CAST(rainfall_lag2 AS DOUBLE) AS rainfall_lag2, CAST(rainfall_lag3 AS DOUBLE) AS rainfall_lag3, CAST(runoff_lag1 AS DOUBLE) AS runoff_lag1, CAST(runoff_lag2 AS DOUBLE) AS runoff_lag2, CAST(runoff_lag3 AS DOUBLE) AS runoff_lag3, CAST(temperature_max_lag1 AS DOUBLE) AS temperature_max_lag1, CAST(temperature_max_lag2 AS DOUBLE) AS temperature_max_lag2, CAST(temperature_max_lag3 AS DOUBLE) AS temperature_max_lag3, CAST(surface_pressure_lag1 AS DOUBLE) AS surface_pressure_lag1, CAST(surface_pressure_lag2 AS DOUBLE) AS surface_pressure_lag2, CAST(surface_pressure_lag3 AS DOUBLE) AS surface_pressure_lag3, CAST(soil_moisture_layer_1_lag1 AS DOUBLE) AS soil_moisture_layer_1_lag1, CAST(soil_moisture_layer_1_lag2 AS DOUBLE) AS soil_moisture_layer_1_lag2, CAST(soil_moisture_layer_1_lag3 AS DOUBLE) AS soil_moisture_layer_1_lag3 FROM lf)
        ON rainfall, rainfall_3d, rainfall_5d, rainfall_7d, rainfall_14d, runoff, surface_runoff, runoff_3d, runoff_7d, soil_moisture_layer_1, soil_moisture_rolling_7d, soil_moisture_anomaly, temperature_avg, temperature_min, temperature_max, rolling_temperature_3d, temperature_anomaly, dewpoint, dewpoint_min, dewpoint_max, surface_pressure, pressure_anomaly, u_component, v_component, wind_speed, total_evaporation, month, day_of_year, season, monsoon_indicator, rainfall_lag1, rainfall_lag2, rainfall_lag3, runoff_lag1, runoff_lag2, runoff_lag3, temperature_max_lag1, temperature_max_lag2, temperature_max_lag3, surface_pressure_lag1, surface_pressure_lag2, surface_pressure_lag3, soil_moisture_layer_1_lag1, soil_moisture_layer_1_lag2, soil_moisture_layer_1_lag3 INTO NAME feature VALUE v),
idx AS (SELECT * FROM (VALUES ('rainfall', 0), ('rainfall_3d', 1), ('rainfall_5d', 2), ('rainfall_7d', 3), ('rainfall_14d', 4), ('runoff', 5), ('surface_runoff', 6), ('runoff_3d', 7), ('runoff_7d', 8), ('soil_moisture_layer_1', 9), ('soil_moisture_rolling_7d', 10), ('soil_moisture_anomaly', 11), ('temperature_avg', 12), ('temperature_min', 13), ('temperature_max', 14), ('rolling_temperature_3d', 15), ('temperature_anomaly', 16), ('dewpoint', 17), ('dewpoint_min', 18), ('dewpoint_max', 19), ('surface_pressure', 20), ('pressure_anomaly', 21), ('u_component', 22), ('v_component', 23), ('wind_speed', 24), ('total_evaporation', 25), ('month', 26), ('day_of_year', 27), ('season', 28), ('monsoon_indicator', 29), ('rainfall_lag1', 30), ('rainfall_lag2', 31), ('rainfall_lag3', 32), ('runoff_lag1', 33), ('runoff_lag2', 34), ('runoff_lag3', 35), ('temperature_max_lag1', 36), ('temperature_max_lag2', 37), ('temperature_max_lag3', 38), ('surface_pressure_lag1', 39), ('surface_pressure_lag2', 40), ('surface_pressure_lag3', 41), ('soil_moisture_layer_1_lag1', 42), ('soil_moisture_layer_1_lag2', 43), ('soil_moisture_layer_1_lag3', 44)) AS t(feature, i)),
allpairs AS (SELECT a.feature AS fa, b.feature AS fb FROM idx a JOIN idx b ON a.i < b.i),
pairs AS (
  SELECT a.feature AS fa, b.feature AS fb, a.v AS x, b.v AS y
  FROM lng a JOIN lng b ON a.rid = b.rid
  JOIN idx ia ON a.feature = ia.feature JOIN idx ib ON b.feature = ib.feature
  WHERE ia.i < ib.i
),
stats AS (
  SELECT fa, fb, count(*) AS n,
         CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL ELSE corr(x, y) END AS r
  FROM pairs GROUP BY fa, fb
),
correlations AS (
  SELECT p.fa AS feature_a, p.fb AS feature_b, coalesce(s.n, 0) AS n, s.r
  FROM allpairs p LEFT JOIN stats s ON p.fa = s.fa AND p.fb = s.fb
)
