profile AS (
SELECT 'grid_cells' AS dataset, 'raw' AS stage, 'cell_id' AS "column", 'bigint' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("cell_id" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("cell_id" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("cell_id" IS NULL) THEN "cell_id" END) AS distinct_values, min(CASE WHEN NOT ("cell_id" IS NULL) THEN CAST("cell_id" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("cell_id" IS NULL) THEN CAST("cell_id" AS DOUBLE) END) AS max_value FROM grid_cells
UNION ALL SELECT 'grid_cells' AS dataset, 'raw' AS stage, 'country' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("country" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("country" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("country" IS NULL) THEN "country" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM grid_cells
UNION ALL SELECT 'grid_cells' AS dataset, 'raw' AS stage, 'region' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("region" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("region" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("region" IS NULL) THEN "region" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM grid_cells
UNION ALL SELECT 'grid_cells' AS dataset, 'raw' AS stage, 'place_name' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("place_name" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("place_name" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("place_name" IS NULL) THEN "place_name" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM grid_cells
UNION ALL SELECT 'grid_cells' AS dataset, 'raw' AS stage, 'latitude' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("latitude" IS NULL OR isnan("latitude"))) AS missing, 100.0 * count(*) FILTER (WHERE ("latitude" IS NULL OR isnan("latitude"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("latitude" IS NULL OR isnan("latitude")) THEN "latitude" END) AS distinct_values, min(CASE WHEN NOT ("latitude" IS NULL OR isnan("latitude")) THEN CAST("latitude" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("latitude" IS NULL OR isnan("latitude")) THEN CAST("latitude" AS DOUBLE) END) AS max_value FROM grid_cells
UNION ALL SELECT 'grid_cells' AS dataset, 'raw' AS stage, 'longitude' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("longitude" IS NULL OR isnan("longitude"))) AS missing, 100.0 * count(*) FILTER (WHERE ("longitude" IS NULL OR isnan("longitude"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("longitude" IS NULL OR isnan("longitude")) THEN "longitude" END) AS distinct_values, min(CASE WHEN NOT ("longitude" IS NULL OR isnan("longitude")) THEN CAST("longitude" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("longitude" IS NULL OR isnan("longitude")) THEN CAST("longitude" AS DOUBLE) END) AS max_value FROM grid_cells
UNION ALL SELECT 'grid_cells' AS dataset, 'raw' AS stage, 'elevation_m' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("elevation_m" IS NULL OR isnan("elevation_m"))) AS missing, 100.0 * count(*) FILTER (WHERE ("elevation_m" IS NULL OR isnan("elevation_m"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("elevation_m" IS NULL OR isnan("elevation_m")) THEN "elevation_m" END) AS distinct_values, min(CASE WHEN NOT ("elevation_m" IS NULL OR isnan("elevation_m")) THEN CAST("elevation_m" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("elevation_m" IS NULL OR isnan("elevation_m")) THEN CAST("elevation_m" AS DOUBLE) END) AS max_value FROM grid_cells
UNION ALL SELECT 'grid_cells' AS dataset, 'raw' AS stage, 'grid_res_deg' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("grid_res_deg" IS NULL OR isnan("grid_res_deg"))) AS missing, 100.0 * count(*) FILTER (WHERE ("grid_res_deg" IS NULL OR isnan("grid_res_deg"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("grid_res_deg" IS NULL OR isnan("grid_res_deg")) THEN "grid_res_deg" END) AS distinct_values, min(CASE WHEN NOT ("grid_res_deg" IS NULL OR isnan("grid_res_deg")) THEN CAST("grid_res_deg" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("grid_res_deg" IS NULL OR isnan("grid_res_deg")) THEN CAST("grid_res_deg" AS DOUBLE) END) AS max_value FROM grid_cells
UNION ALL SELECT 'rain_daily' AS dataset, 'raw' AS stage, 'cell_id' AS "column", 'bigint' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("cell_id" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("cell_id" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("cell_id" IS NULL) THEN "cell_id" END) AS distinct_values, min(CASE WHEN NOT ("cell_id" IS NULL) THEN CAST("cell_id" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("cell_id" IS NULL) THEN CAST("cell_id" AS DOUBLE) END) AS max_value FROM rain_daily
UNION ALL SELECT 'rain_daily' AS dataset, 'raw' AS stage, 'date' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("date" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("date" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("date" IS NULL) THEN "date" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM rain_daily
UNION ALL SELECT 'rain_daily' AS dataset, 'raw' AS stage, 'rainfall_mm' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("rainfall_mm" IS NULL OR isnan("rainfall_mm"))) AS missing, 100.0 * count(*) FILTER (WHERE ("rainfall_mm" IS NULL OR isnan("rainfall_mm"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("rainfall_mm" IS NULL OR isnan("rainfall_mm")) THEN "rainfall_mm" END) AS distinct_values, min(CASE WHEN NOT ("rainfall_mm" IS NULL OR isnan("rainfall_mm")) THEN CAST("rainfall_mm" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("rainfall_mm" IS NULL OR isnan("rainfall_mm")) THEN CAST("rainfall_mm" AS DOUBLE) END) AS max_value FROM rain_daily
UNION ALL SELECT 'land_daily' AS dataset, 'raw' AS stage, 'cell_id' AS "column", 'bigint' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("cell_id" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("cell_id" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("cell_id" IS NULL) THEN "cell_id" END) AS distinct_values, min(CASE WHEN NOT ("cell_id" IS NULL) THEN CAST("cell_id" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("cell_id" IS NULL) THEN CAST("cell_id" AS DOUBLE) END) AS max_value FROM land_daily
UNION ALL SELECT 'land_daily' AS dataset, 'raw' AS stage, 'date' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("date" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("date" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("date" IS NULL) THEN "date" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM land_daily
UNION ALL SELECT 'land_daily' AS dataset, 'raw' AS stage, 'runoff_m' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("runoff_m" IS NULL OR isnan("runoff_m"))) AS missing, 100.0 * count(*) FILTER (WHERE ("runoff_m" IS NULL OR isnan("runoff_m"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("runoff_m" IS NULL OR isnan("runoff_m")) THEN "runoff_m" END) AS distinct_values, min(CASE WHEN NOT ("runoff_m" IS NULL OR isnan("runoff_m")) THEN CAST("runoff_m" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("runoff_m" IS NULL OR isnan("runoff_m")) THEN CAST("runoff_m" AS DOUBLE) END) AS max_value FROM land_daily
UNION ALL SELECT 'land_daily' AS dataset, 'raw' AS stage, 'sub_surface_runoff_m' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("sub_surface_runoff_m" IS NULL OR isnan("sub_surface_runoff_m"))) AS missing, 100.0 * count(*) FILTER (WHERE ("sub_surface_runoff_m" IS NULL OR isnan("sub_surface_runoff_m"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("sub_surface_runoff_m" IS NULL OR isnan("sub_surface_runoff_m")) THEN "sub_surface_runoff_m" END) AS distinct_values, min(CASE WHEN NOT ("sub_surface_runoff_m" IS NULL OR isnan("sub_surface_runoff_m")) THEN CAST("sub_surface_runoff_m" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("sub_surface_runoff_m" IS NULL OR isnan("sub_surface_runoff_m")) THEN CAST("sub_surface_runoff_m" AS DOUBLE) END) AS max_value FROM land_daily
UNION ALL SELECT 'land_daily' AS dataset, 'raw' AS stage, 'surface_runoff_m' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("surface_runoff_m" IS NULL OR isnan("surface_runoff_m"))) AS missing, 100.0 * count(*) FILTER (WHERE ("surface_runoff_m" IS NULL OR isnan("surface_runoff_m"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("surface_runoff_m" IS NULL OR isnan("surface_runoff_m")) THEN "surface_runoff_m" END) AS distinct_values, min(CASE WHEN NOT ("surface_runoff_m" IS NULL OR isnan("surface_runoff_m")) THEN CAST("surface_runoff_m" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("surface_runoff_m" IS NULL OR isnan("surface_runoff_m")) THEN CAST("surface_runoff_m" AS DOUBLE) END) AS max_value FROM land_daily
UNION ALL SELECT 'land_daily' AS dataset, 'raw' AS stage, 'volumetric_soil_water_layer_1' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("volumetric_soil_water_layer_1" IS NULL OR isnan("volumetric_soil_water_layer_1"))) AS missing, 100.0 * count(*) FILTER (WHERE ("volumetric_soil_water_layer_1" IS NULL OR isnan("volumetric_soil_water_layer_1"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("volumetric_soil_water_layer_1" IS NULL OR isnan("volumetric_soil_water_layer_1")) THEN "volumetric_soil_water_layer_1" END) AS distinct_values, min(CASE WHEN NOT ("volumetric_soil_water_layer_1" IS NULL OR isnan("volumetric_soil_water_layer_1")) THEN CAST("volumetric_soil_water_layer_1" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("volumetric_soil_water_layer_1" IS NULL OR isnan("volumetric_soil_water_layer_1")) THEN CAST("volumetric_soil_water_layer_1" AS DOUBLE) END) AS max_value FROM land_daily
UNION ALL SELECT 'land_daily' AS dataset, 'raw' AS stage, 'volumetric_soil_water_layer_2' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("volumetric_soil_water_layer_2" IS NULL OR isnan("volumetric_soil_water_layer_2"))) AS missing, 100.0 * count(*) FILTER (WHERE ("volumetric_soil_water_layer_2" IS NULL OR isnan("volumetric_soil_water_layer_2"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("volumetric_soil_water_layer_2" IS NULL OR isnan("volumetric_soil_water_layer_2")) THEN "volumetric_soil_water_layer_2" END) AS distinct_values, min(CASE WHEN NOT ("volumetric_soil_water_layer_2" IS NULL OR isnan("volumetric_soil_water_layer_2")) THEN CAST("volumetric_soil_water_layer_2" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("volumetric_soil_water_layer_2" IS NULL OR isnan("volumetric_soil_water_layer_2")) THEN CAST("volumetric_soil_water_layer_2" AS DOUBLE) END) AS max_value FROM land_daily
UNION ALL SELECT 'land_daily' AS dataset, 'raw' AS stage, 'volumetric_soil_water_layer_3' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("volumetric_soil_water_layer_3" IS NULL OR isnan("volumetric_soil_water_layer_3"))) AS missing, 100.0 * count(*) FILTER (WHERE ("volumetric_soil_water_layer_3" IS NULL OR isnan("volumetric_soil_water_layer_3"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("volumetric_soil_water_layer_3" IS NULL OR isnan("volumetric_soil_water_layer_3")) THEN "volumetric_soil_water_layer_3" END) AS distinct_values, min(CASE WHEN NOT ("volumetric_soil_water_layer_3" IS NULL OR isnan("volumetric_soil_water_layer_3")) THEN CAST("volumetric_soil_water_layer_3" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("volumetric_soil_water_layer_3" IS NULL OR isnan("volumetric_soil_water_layer_3")) THEN CAST("volumetric_soil_water_layer_3" AS DOUBLE) END) AS max_value FROM land_daily
UNION ALL SELECT 'land_daily' AS dataset, 'raw' AS stage, 'volumetric_soil_water_layer_4' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("volumetric_soil_water_layer_4" IS NULL OR isnan("volumetric_soil_water_layer_4"))) AS missing, 100.0 * count(*) FILTER (WHERE ("volumetric_soil_water_layer_4" IS NULL OR isnan("volumetric_soil_water_layer_4"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("volumetric_soil_water_layer_4" IS NULL OR isnan("volumetric_soil_water_layer_4")) THEN "volumetric_soil_water_layer_4" END) AS distinct_values, min(CASE WHEN NOT ("volumetric_soil_water_layer_4" IS NULL OR isnan("volumetric_soil_water_layer_4")) THEN CAST("volumetric_soil_water_layer_4" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("volumetric_soil_water_layer_4" IS NULL OR isnan("volumetric_soil_water_layer_4")) THEN CAST("volumetric_soil_water_layer_4" AS DOUBLE) END) AS max_value FROM land_daily
UNION ALL SELECT 'land_daily' AS dataset, 'raw' AS stage, 'total_evaporation_m' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("total_evaporation_m" IS NULL OR isnan("total_evaporation_m"))) AS missing, 100.0 * count(*) FILTER (WHERE ("total_evaporation_m" IS NULL OR isnan("total_evaporation_m"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("total_evaporation_m" IS NULL OR isnan("total_evaporation_m")) THEN "total_evaporation_m" END) AS distinct_values, min(CASE WHEN NOT ("total_evaporation_m" IS NULL OR isnan("total_evaporation_m")) THEN CAST("total_evaporation_m" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("total_evaporation_m" IS NULL OR isnan("total_evaporation_m")) THEN CAST("total_evaporation_m" AS DOUBLE) END) AS max_value FROM land_daily
UNION ALL SELECT 'land_daily' AS dataset, 'raw' AS stage, 'system_index' AS "column", 'bigint' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("system_index" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("system_index" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("system_index" IS NULL) THEN "system_index" END) AS distinct_values, min(CASE WHEN NOT ("system_index" IS NULL) THEN CAST("system_index" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("system_index" IS NULL) THEN CAST("system_index" AS DOUBLE) END) AS max_value FROM land_daily
UNION ALL SELECT 'land_daily' AS dataset, 'raw' AS stage, 'geo' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("geo" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("geo" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("geo" IS NULL) THEN "geo" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM land_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'cell_id' AS "column", 'bigint' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("cell_id" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("cell_id" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("cell_id" IS NULL) THEN "cell_id" END) AS distinct_values, min(CASE WHEN NOT ("cell_id" IS NULL) THEN CAST("cell_id" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("cell_id" IS NULL) THEN CAST("cell_id" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'date' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("date" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("date" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("date" IS NULL) THEN "date" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'temperature_avg_C' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("temperature_avg_C" IS NULL OR isnan("temperature_avg_C"))) AS missing, 100.0 * count(*) FILTER (WHERE ("temperature_avg_C" IS NULL OR isnan("temperature_avg_C"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("temperature_avg_C" IS NULL OR isnan("temperature_avg_C")) THEN "temperature_avg_C" END) AS distinct_values, min(CASE WHEN NOT ("temperature_avg_C" IS NULL OR isnan("temperature_avg_C")) THEN CAST("temperature_avg_C" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("temperature_avg_C" IS NULL OR isnan("temperature_avg_C")) THEN CAST("temperature_avg_C" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'temperature_min_C' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("temperature_min_C" IS NULL OR isnan("temperature_min_C"))) AS missing, 100.0 * count(*) FILTER (WHERE ("temperature_min_C" IS NULL OR isnan("temperature_min_C"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("temperature_min_C" IS NULL OR isnan("temperature_min_C")) THEN "temperature_min_C" END) AS distinct_values, min(CASE WHEN NOT ("temperature_min_C" IS NULL OR isnan("temperature_min_C")) THEN CAST("temperature_min_C" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("temperature_min_C" IS NULL OR isnan("temperature_min_C")) THEN CAST("temperature_min_C" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'temperature_max_C' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("temperature_max_C" IS NULL OR isnan("temperature_max_C"))) AS missing, 100.0 * count(*) FILTER (WHERE ("temperature_max_C" IS NULL OR isnan("temperature_max_C"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("temperature_max_C" IS NULL OR isnan("temperature_max_C")) THEN "temperature_max_C" END) AS distinct_values, min(CASE WHEN NOT ("temperature_max_C" IS NULL OR isnan("temperature_max_C")) THEN CAST("temperature_max_C" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("temperature_max_C" IS NULL OR isnan("temperature_max_C")) THEN CAST("temperature_max_C" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'dewpoint_C' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("dewpoint_C" IS NULL OR isnan("dewpoint_C"))) AS missing, 100.0 * count(*) FILTER (WHERE ("dewpoint_C" IS NULL OR isnan("dewpoint_C"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("dewpoint_C" IS NULL OR isnan("dewpoint_C")) THEN "dewpoint_C" END) AS distinct_values, min(CASE WHEN NOT ("dewpoint_C" IS NULL OR isnan("dewpoint_C")) THEN CAST("dewpoint_C" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("dewpoint_C" IS NULL OR isnan("dewpoint_C")) THEN CAST("dewpoint_C" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'dewpoint_max_C' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("dewpoint_max_C" IS NULL OR isnan("dewpoint_max_C"))) AS missing, 100.0 * count(*) FILTER (WHERE ("dewpoint_max_C" IS NULL OR isnan("dewpoint_max_C"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("dewpoint_max_C" IS NULL OR isnan("dewpoint_max_C")) THEN "dewpoint_max_C" END) AS distinct_values, min(CASE WHEN NOT ("dewpoint_max_C" IS NULL OR isnan("dewpoint_max_C")) THEN CAST("dewpoint_max_C" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("dewpoint_max_C" IS NULL OR isnan("dewpoint_max_C")) THEN CAST("dewpoint_max_C" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'dewpoint_min_C' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("dewpoint_min_C" IS NULL OR isnan("dewpoint_min_C"))) AS missing, 100.0 * count(*) FILTER (WHERE ("dewpoint_min_C" IS NULL OR isnan("dewpoint_min_C"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("dewpoint_min_C" IS NULL OR isnan("dewpoint_min_C")) THEN "dewpoint_min_C" END) AS distinct_values, min(CASE WHEN NOT ("dewpoint_min_C" IS NULL OR isnan("dewpoint_min_C")) THEN CAST("dewpoint_min_C" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("dewpoint_min_C" IS NULL OR isnan("dewpoint_min_C")) THEN CAST("dewpoint_min_C" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'surface_pressure_hPa' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("surface_pressure_hPa" IS NULL OR isnan("surface_pressure_hPa"))) AS missing, 100.0 * count(*) FILTER (WHERE ("surface_pressure_hPa" IS NULL OR isnan("surface_pressure_hPa"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("surface_pressure_hPa" IS NULL OR isnan("surface_pressure_hPa")) THEN "surface_pressure_hPa" END) AS distinct_values, min(CASE WHEN NOT ("surface_pressure_hPa" IS NULL OR isnan("surface_pressure_hPa")) THEN CAST("surface_pressure_hPa" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("surface_pressure_hPa" IS NULL OR isnan("surface_pressure_hPa")) THEN CAST("surface_pressure_hPa" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'surface_pressure_max_hPa' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("surface_pressure_max_hPa" IS NULL OR isnan("surface_pressure_max_hPa"))) AS missing, 100.0 * count(*) FILTER (WHERE ("surface_pressure_max_hPa" IS NULL OR isnan("surface_pressure_max_hPa"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("surface_pressure_max_hPa" IS NULL OR isnan("surface_pressure_max_hPa")) THEN "surface_pressure_max_hPa" END) AS distinct_values, min(CASE WHEN NOT ("surface_pressure_max_hPa" IS NULL OR isnan("surface_pressure_max_hPa")) THEN CAST("surface_pressure_max_hPa" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("surface_pressure_max_hPa" IS NULL OR isnan("surface_pressure_max_hPa")) THEN CAST("surface_pressure_max_hPa" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'surface_pressure_min_hPa' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("surface_pressure_min_hPa" IS NULL OR isnan("surface_pressure_min_hPa"))) AS missing, 100.0 * count(*) FILTER (WHERE ("surface_pressure_min_hPa" IS NULL OR isnan("surface_pressure_min_hPa"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("surface_pressure_min_hPa" IS NULL OR isnan("surface_pressure_min_hPa")) THEN "surface_pressure_min_hPa" END) AS distinct_values, min(CASE WHEN NOT ("surface_pressure_min_hPa" IS NULL OR isnan("surface_pressure_min_hPa")) THEN CAST("surface_pressure_min_hPa" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("surface_pressure_min_hPa" IS NULL OR isnan("surface_pressure_min_hPa")) THEN CAST("surface_pressure_min_hPa" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'u_component_of_wind_10m' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("u_component_of_wind_10m" IS NULL OR isnan("u_component_of_wind_10m"))) AS missing, 100.0 * count(*) FILTER (WHERE ("u_component_of_wind_10m" IS NULL OR isnan("u_component_of_wind_10m"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("u_component_of_wind_10m" IS NULL OR isnan("u_component_of_wind_10m")) THEN "u_component_of_wind_10m" END) AS distinct_values, min(CASE WHEN NOT ("u_component_of_wind_10m" IS NULL OR isnan("u_component_of_wind_10m")) THEN CAST("u_component_of_wind_10m" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("u_component_of_wind_10m" IS NULL OR isnan("u_component_of_wind_10m")) THEN CAST("u_component_of_wind_10m" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'v_component_of_wind_10m' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("v_component_of_wind_10m" IS NULL OR isnan("v_component_of_wind_10m"))) AS missing, 100.0 * count(*) FILTER (WHERE ("v_component_of_wind_10m" IS NULL OR isnan("v_component_of_wind_10m"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("v_component_of_wind_10m" IS NULL OR isnan("v_component_of_wind_10m")) THEN "v_component_of_wind_10m" END) AS distinct_values, min(CASE WHEN NOT ("v_component_of_wind_10m" IS NULL OR isnan("v_component_of_wind_10m")) THEN CAST("v_component_of_wind_10m" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("v_component_of_wind_10m" IS NULL OR isnan("v_component_of_wind_10m")) THEN CAST("v_component_of_wind_10m" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'wind_speed_ms' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("wind_speed_ms" IS NULL OR isnan("wind_speed_ms"))) AS missing, 100.0 * count(*) FILTER (WHERE ("wind_speed_ms" IS NULL OR isnan("wind_speed_ms"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("wind_speed_ms" IS NULL OR isnan("wind_speed_ms")) THEN "wind_speed_ms" END) AS distinct_values, min(CASE WHEN NOT ("wind_speed_ms" IS NULL OR isnan("wind_speed_ms")) THEN CAST("wind_speed_ms" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("wind_speed_ms" IS NULL OR isnan("wind_speed_ms")) THEN CAST("wind_speed_ms" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'system_index' AS "column", 'bigint' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("system_index" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("system_index" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("system_index" IS NULL) THEN "system_index" END) AS distinct_values, min(CASE WHEN NOT ("system_index" IS NULL) THEN CAST("system_index" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("system_index" IS NULL) THEN CAST("system_index" AS DOUBLE) END) AS max_value FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'raw' AS stage, 'geo' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("geo" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("geo" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("geo" IS NULL) THEN "geo" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM atmos_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'date' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("date" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("date" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("date" IS NULL) THEN "date" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'state' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("state" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("state" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("state" IS NULL) THEN "state" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'city' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("city" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("city" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("city" IS NULL) THEN "city" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'latitude' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("latitude" IS NULL OR isnan("latitude"))) AS missing, 100.0 * count(*) FILTER (WHERE ("latitude" IS NULL OR isnan("latitude"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("latitude" IS NULL OR isnan("latitude")) THEN "latitude" END) AS distinct_values, min(CASE WHEN NOT ("latitude" IS NULL OR isnan("latitude")) THEN CAST("latitude" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("latitude" IS NULL OR isnan("latitude")) THEN CAST("latitude" AS DOUBLE) END) AS max_value FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'longitude' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("longitude" IS NULL OR isnan("longitude"))) AS missing, 100.0 * count(*) FILTER (WHERE ("longitude" IS NULL OR isnan("longitude"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("longitude" IS NULL OR isnan("longitude")) THEN "longitude" END) AS distinct_values, min(CASE WHEN NOT ("longitude" IS NULL OR isnan("longitude")) THEN CAST("longitude" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("longitude" IS NULL OR isnan("longitude")) THEN CAST("longitude" AS DOUBLE) END) AS max_value FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'T2M' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("T2M" IS NULL OR isnan("T2M"))) AS missing, 100.0 * count(*) FILTER (WHERE ("T2M" IS NULL OR isnan("T2M"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("T2M" IS NULL OR isnan("T2M")) THEN "T2M" END) AS distinct_values, min(CASE WHEN NOT ("T2M" IS NULL OR isnan("T2M")) THEN CAST("T2M" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("T2M" IS NULL OR isnan("T2M")) THEN CAST("T2M" AS DOUBLE) END) AS max_value FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'T2M_MAX' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("T2M_MAX" IS NULL OR isnan("T2M_MAX"))) AS missing, 100.0 * count(*) FILTER (WHERE ("T2M_MAX" IS NULL OR isnan("T2M_MAX"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("T2M_MAX" IS NULL OR isnan("T2M_MAX")) THEN "T2M_MAX" END) AS distinct_values, min(CASE WHEN NOT ("T2M_MAX" IS NULL OR isnan("T2M_MAX")) THEN CAST("T2M_MAX" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("T2M_MAX" IS NULL OR isnan("T2M_MAX")) THEN CAST("T2M_MAX" AS DOUBLE) END) AS max_value FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'T2M_MIN' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("T2M_MIN" IS NULL OR isnan("T2M_MIN"))) AS missing, 100.0 * count(*) FILTER (WHERE ("T2M_MIN" IS NULL OR isnan("T2M_MIN"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("T2M_MIN" IS NULL OR isnan("T2M_MIN")) THEN "T2M_MIN" END) AS distinct_values, min(CASE WHEN NOT ("T2M_MIN" IS NULL OR isnan("T2M_MIN")) THEN CAST("T2M_MIN" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("T2M_MIN" IS NULL OR isnan("T2M_MIN")) THEN CAST("T2M_MIN" AS DOUBLE) END) AS max_value FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'T2MDEW' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("T2MDEW" IS NULL OR isnan("T2MDEW"))) AS missing, 100.0 * count(*) FILTER (WHERE ("T2MDEW" IS NULL OR isnan("T2MDEW"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("T2MDEW" IS NULL OR isnan("T2MDEW")) THEN "T2MDEW" END) AS distinct_values, min(CASE WHEN NOT ("T2MDEW" IS NULL OR isnan("T2MDEW")) THEN CAST("T2MDEW" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("T2MDEW" IS NULL OR isnan("T2MDEW")) THEN CAST("T2MDEW" AS DOUBLE) END) AS max_value FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'RH2M' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("RH2M" IS NULL OR isnan("RH2M"))) AS missing, 100.0 * count(*) FILTER (WHERE ("RH2M" IS NULL OR isnan("RH2M"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("RH2M" IS NULL OR isnan("RH2M")) THEN "RH2M" END) AS distinct_values, min(CASE WHEN NOT ("RH2M" IS NULL OR isnan("RH2M")) THEN CAST("RH2M" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("RH2M" IS NULL OR isnan("RH2M")) THEN CAST("RH2M" AS DOUBLE) END) AS max_value FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'WS10M' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("WS10M" IS NULL OR isnan("WS10M"))) AS missing, 100.0 * count(*) FILTER (WHERE ("WS10M" IS NULL OR isnan("WS10M"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("WS10M" IS NULL OR isnan("WS10M")) THEN "WS10M" END) AS distinct_values, min(CASE WHEN NOT ("WS10M" IS NULL OR isnan("WS10M")) THEN CAST("WS10M" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("WS10M" IS NULL OR isnan("WS10M")) THEN CAST("WS10M" AS DOUBLE) END) AS max_value FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'PS' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("PS" IS NULL OR isnan("PS"))) AS missing, 100.0 * count(*) FILTER (WHERE ("PS" IS NULL OR isnan("PS"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("PS" IS NULL OR isnan("PS")) THEN "PS" END) AS distinct_values, min(CASE WHEN NOT ("PS" IS NULL OR isnan("PS")) THEN CAST("PS" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("PS" IS NULL OR isnan("PS")) THEN CAST("PS" AS DOUBLE) END) AS max_value FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'raw' AS stage, 'PRECTOTCORR' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("PRECTOTCORR" IS NULL OR isnan("PRECTOTCORR"))) AS missing, 100.0 * count(*) FILTER (WHERE ("PRECTOTCORR" IS NULL OR isnan("PRECTOTCORR"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("PRECTOTCORR" IS NULL OR isnan("PRECTOTCORR")) THEN "PRECTOTCORR" END) AS distinct_values, min(CASE WHEN NOT ("PRECTOTCORR" IS NULL OR isnan("PRECTOTCORR")) THEN CAST("PRECTOTCORR" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("PRECTOTCORR" IS NULL OR isnan("PRECTOTCORR")) THEN CAST("PRECTOTCORR" AS DOUBLE) END) AS max_value FROM station_daily
UNION ALL SELECT 'point_files' AS dataset, 'raw' AS stage, 'file_path' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("file_path" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("file_path" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("file_path" IS NULL) THEN "file_path" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM point_files
UNION ALL SELECT 'point_files' AS dataset, 'raw' AS stage, 'modified_at' AS "column", 'timestamp' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("modified_at" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("modified_at" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("modified_at" IS NULL) THEN "modified_at" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM point_files
UNION ALL SELECT 'point_files' AS dataset, 'raw' AS stage, 'content' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("content" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("content" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("content" IS NULL) THEN "content" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM point_files
UNION ALL SELECT 'checksum_manifest' AS dataset, 'raw' AS stage, 'file_path' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("file_path" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("file_path" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("file_path" IS NULL) THEN "file_path" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM checksum_manifest
UNION ALL SELECT 'checksum_manifest' AS dataset, 'raw' AS stage, 'sha256' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("sha256" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("sha256" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("sha256" IS NULL) THEN "sha256" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM checksum_manifest
UNION ALL SELECT 'checksum_manifest' AS dataset, 'raw' AS stage, 'size_bytes' AS "column", 'bigint' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("size_bytes" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("size_bytes" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("size_bytes" IS NULL) THEN "size_bytes" END) AS distinct_values, min(CASE WHEN NOT ("size_bytes" IS NULL) THEN CAST("size_bytes" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("size_bytes" IS NULL) THEN CAST("size_bytes" AS DOUBLE) END) AS max_value FROM checksum_manifest
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'system_index' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("system_index" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("system_index" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("system_index" IS NULL) THEN "system_index" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'country' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("country" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("country" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("country" IS NULL) THEN "country" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'country_code' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("country_code" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("country_code" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("country_code" IS NULL) THEN "country_code" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'gfd_country_name' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("gfd_country_name" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("gfd_country_name" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("gfd_country_name" IS NULL) THEN "gfd_country_name" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'glide_index' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("glide_index" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("glide_index" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("glide_index" IS NULL) THEN "glide_index" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'main_cause' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("main_cause" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("main_cause" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("main_cause" IS NULL) THEN "main_cause" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'other_country' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("other_country" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("other_country" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("other_country" IS NULL) THEN "other_country" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'primary_country' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("primary_country" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("primary_country" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("primary_country" IS NULL) THEN "primary_country" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'validation_type' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("validation_type" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("validation_type" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("validation_type" IS NULL) THEN "validation_type" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'geo' AS "column", 'string' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("geo" IS NULL)) AS missing, 100.0 * count(*) FILTER (WHERE ("geo" IS NULL)) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("geo" IS NULL) THEN "geo" END) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'event_id' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("event_id" IS NULL OR isnan("event_id"))) AS missing, 100.0 * count(*) FILTER (WHERE ("event_id" IS NULL OR isnan("event_id"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("event_id" IS NULL OR isnan("event_id")) THEN "event_id" END) AS distinct_values, min(CASE WHEN NOT ("event_id" IS NULL OR isnan("event_id")) THEN CAST("event_id" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("event_id" IS NULL OR isnan("event_id")) THEN CAST("event_id" AS DOUBLE) END) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'deaths' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("deaths" IS NULL OR isnan("deaths"))) AS missing, 100.0 * count(*) FILTER (WHERE ("deaths" IS NULL OR isnan("deaths"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("deaths" IS NULL OR isnan("deaths")) THEN "deaths" END) AS distinct_values, min(CASE WHEN NOT ("deaths" IS NULL OR isnan("deaths")) THEN CAST("deaths" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("deaths" IS NULL OR isnan("deaths")) THEN CAST("deaths" AS DOUBLE) END) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'displaced_people' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("displaced_people" IS NULL OR isnan("displaced_people"))) AS missing, 100.0 * count(*) FILTER (WHERE ("displaced_people" IS NULL OR isnan("displaced_people"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("displaced_people" IS NULL OR isnan("displaced_people")) THEN "displaced_people" END) AS distinct_values, min(CASE WHEN NOT ("displaced_people" IS NULL OR isnan("displaced_people")) THEN CAST("displaced_people" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("displaced_people" IS NULL OR isnan("displaced_people")) THEN CAST("displaced_people" AS DOUBLE) END) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'latitude' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("latitude" IS NULL OR isnan("latitude"))) AS missing, 100.0 * count(*) FILTER (WHERE ("latitude" IS NULL OR isnan("latitude"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("latitude" IS NULL OR isnan("latitude")) THEN "latitude" END) AS distinct_values, min(CASE WHEN NOT ("latitude" IS NULL OR isnan("latitude")) THEN CAST("latitude" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("latitude" IS NULL OR isnan("latitude")) THEN CAST("latitude" AS DOUBLE) END) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'longitude' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("longitude" IS NULL OR isnan("longitude"))) AS missing, 100.0 * count(*) FILTER (WHERE ("longitude" IS NULL OR isnan("longitude"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("longitude" IS NULL OR isnan("longitude")) THEN "longitude" END) AS distinct_values, min(CASE WHEN NOT ("longitude" IS NULL OR isnan("longitude")) THEN CAST("longitude" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("longitude" IS NULL OR isnan("longitude")) THEN CAST("longitude" AS DOUBLE) END) AS max_value FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'raw' AS stage, 'severity' AS "column", 'double' AS dtype, count(*) AS rows, count(*) FILTER (WHERE ("severity" IS NULL OR isnan("severity"))) AS missing, 100.0 * count(*) FILTER (WHERE ("severity" IS NULL OR isnan("severity"))) / count(*) AS missing_pct, count(DISTINCT CASE WHEN NOT ("severity" IS NULL OR isnan("severity")) THEN "severity" END) AS distinct_values, min(CASE WHEN NOT ("severity" IS NULL OR isnan("severity")) THEN CAST("severity" AS DOUBLE) END) AS min_value, max(CASE WHEN NOT ("severity" IS NULL OR isnan("severity")) THEN CAST("severity" AS DOUBLE) END) AS max_value FROM flood_events
)
