-- Features joined to labels, with the chronological split.
WITH @include(features)@, @include(labels)@
SELECT f.cell_id, f.date,
       CASE WHEN f.date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31' THEN 'train'
            WHEN f.date BETWEEN DATE '2013-01-01' AND DATE '2015-12-31' THEN 'validation'
            WHEN f.date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' THEN 'test' ELSE 'other' END AS split,
       l.flood_target, l.heatwave_target, l.compound_target, f.rainfall, f.rainfall_3d, f.rainfall_5d, f.rainfall_7d, f.rainfall_14d, f.runoff, f.surface_runoff, f.runoff_3d, f.runoff_7d, f.soil_moisture_layer_1, f.soil_moisture_rolling_7d, f.soil_moisture_anomaly, f.temperature_avg, f.temperature_min, f.temperature_max, f.rolling_temperature_3d, f.temperature_anomaly, f.dewpoint, f.dewpoint_min, f.dewpoint_max, f.surface_pressure, f.pressure_anomaly, f.u_component, f.v_component, f.wind_speed, f.total_evaporation, f.month, f.day_of_year, f.season, f.monsoon_indicator, f.rainfall_lag1, f.rainfall_lag2, f.rainfall_lag3, f.runoff_lag1, f.runoff_lag2, f.runoff_lag3, f.temperature_max_lag1, f.temperature_max_lag2, f.temperature_max_lag3, f.surface_pressure_lag1, f.surface_pressure_lag2, f.surface_pressure_lag3, f.soil_moisture_layer_1_lag1, f.soil_moisture_layer_1_lag2, f.soil_moisture_layer_1_lag3
FROM features f JOIN labels l ON f.cell_id = l.cell_id AND f.date = l.date
