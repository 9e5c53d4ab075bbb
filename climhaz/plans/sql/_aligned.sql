rc AS (SELECT cell_id, CAST(date AS DATE) AS date, CASE WHEN isnan(rainfall_mm) OR rainfall_mm = -999 THEN NULL ELSE rainfall_mm END AS rainfall_mm FROM (SELECT DISTINCT * FROM rain_daily)),
l0 AS (SELECT cell_id, CAST(date AS DATE) AS date, CASE WHEN isnan(runoff_m) OR runoff_m = -999 THEN NULL ELSE runoff_m END AS runoff_m, CASE WHEN isnan(sub_surface_runoff_m) OR sub_surface_runoff_m = -999 THEN NULL ELSE sub_surface_runoff_m END AS sub_surface_runoff_m, CASE WHEN isnan(surface_runoff_m) OR surface_runoff_m = -999 THEN NULL ELSE surface_runoff_m END AS surface_runoff_m, CASE WHEN isnan(volumetric_soil_water_layer_1) OR volumetric_soil_water_layer_1 = -999 THEN NULL ELSE volumetric_soil_water_layer_1 END AS volumetric_soil_water_layer_1, CASE WHEN isnan(volumetric_soil_water_layer_2) OR volumetric_soil_water_layer_2 = -999 THEN NULL ELSE volumetric_soil_water_layer_2 END AS volumetric_soil_water_layer_2, CASE WHEN isnan(volumetric_soil_water_layer_3) OR volumetric_soil_water_layer_3 = -999 THEN NULL ELSE volumetric_soil_water_layer_3 END AS volumetric_soil_water_layer_3, CASE WHEN isnan(volumetric_soil_water_layer_4) OR volumetric_soil_water_layer_4 = -999 THEN NULL ELSE volumetric_soil_water_layer_4 END AS volumetric_soil_water_layer_4, CASE WHEN isnan(total_evaporation_m) OR total_evaporation_m = -999 THEN NULL ELSE total_evaporation_m END AS total_evaporation_m FROM (SELECT DISTINCT * FROM land_daily)),
lm AS (SELECT cell_id, avg(total_evaporation_m) AS m FROM l0 GROUP BY cell_id),
lc AS (SELECT l0.cell_id, l0.date, l0.runoff_m, l0.sub_surface_runoff_m, l0.surface_runoff_m, l0.volumetric_soil_water_layer_1, l0.volumetric_soil_water_layer_2, l0.volumetric_soil_water_layer_3, l0.volumetric_soil_water_layer_4, CASE WHEN lm.m < 0 THEN abs(l0.total_evaporation_m) ELSE l0.total_evaporation_m END AS total_evaporation_m FROM l0 JOIN lm ON l0.cell_id = lm.cell_id),
ac AS (SELECT cell_id, CAST(date AS DATE) AS date, CASE WHEN isnan(temperature_avg_C) OR temperature_avg_C = -999 THEN NULL ELSE temperature_avg_C END AS temperature_avg_C, CASE WHEN isnan(temperature_min_C) OR temperature_min_C = -999 THEN NULL ELSE temperature_min_C END AS temperature_min_C, CASE WHEN isnan(temperature_max_C) OR temperature_max_C = -999 THEN NULL ELSE temperature_max_C END AS temperature_max_C, CASE WHEN isnan(dewpoint_C) OR dewpoint_C = -999 THEN NULL ELSE dewpoint_C END AS dewpoint_C, CASE WHEN isnan(dewpoint_max_C) OR dewpoint_max_C = -999 THEN NULL ELSE dewpoint_max_C END AS dewpoint_max_C, CASE WHEN isnan(dewpoint_min_C) OR dewpoint_min_C = -999 THEN NULL ELSE dewpoint_min_C END AS dewpoint_min_C, CASE WHEN isnan(surface_pressure_hPa) OR surface_pressure_hPa = -999 THEN NULL ELSE surface_pressure_hPa END AS surface_pressure_hPa, CASE WHEN isnan(surface_pressure_max_hPa) OR surface_pressure_max_hPa = -999 THEN NULL ELSE surface_pressure_max_hPa END AS surface_pressure_max_hPa, CASE WHEN isnan(surface_pressure_min_hPa) OR surface_pressure_min_hPa = -999 THEN NULL ELSE surface_pressure_min_hPa END AS surface_pressure_min_hPa, CASE WHEN isnan(u_component_of_wind_10m) OR u_component_of_wind_10m = -999 THEN NULL ELSE u_component_of_wind_10m END AS u_component_of_wind_10m, CASE WHEN isnan(v_component_of_wind_10m) OR v_component_of_wind_10m = -999 THEN NULL ELSE v_component_of_wind_10m END AS v_component_of_wind_10m, CASE WHEN isnan(wind_speed_ms) OR wind_speed_ms = -999 THEN NULL ELSE wind_speed_ms END AS wind_speed_ms FROM (SELECT DISTINCT * FROM atmos_daily)),
j1 AS (SELECT coalesce(rc.cell_id, lc.cell_id) AS cell_id, coalesce(rc.date, lc.date) AS date, rc.rainfall_mm,
              lc.runoff_m, lc.sub_surface_runoff_m, lc.surface_runoff_m, lc.volumetric_soil_water_layer_1, lc.volumetric_soil_water_layer_2, lc.volumetric_soil_water_layer_3, lc.volumetric_soil_water_layer_4, lc.total_evaporation_m
       FROM rc FULL JOIN lc ON rc.cell_id = lc.cell_id AND rc.date = lc.date),
aligned AS (SELECT coalesce(j1.cell_id, ac.cell_id) AS cell_id, coalesce(j1.date, ac.date) AS date,
       j1.rainfall_mm, j1.runoff_m, j1.sub_surface_runoff_m, j1.surface_runoff_m, j1.volumetric_soil_water_layer_1, j1.volumetric_soil_water_layer_2, j1.volumetric_soil_water_layer_3, j1.volumetric_soil_water_layer_4, j1.total_evaporation_m, ac.temperature_avg_C, ac.temperature_min_C, ac.temperature_max_C, ac.dewpoint_C, ac.dewpoint_max_C, ac.dewpoint_min_C, ac.surface_pressure_hPa, ac.surface_pressure_max_hPa, ac.surface_pressure_min_hPa, ac.u_component_of_wind_10m, ac.v_component_of_wind_10m, ac.wind_speed_ms
FROM j1 FULL JOIN ac ON j1.cell_id = ac.cell_id AND j1.date = ac.date
)
