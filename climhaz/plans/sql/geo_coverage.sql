-- Bounding box and distinct coordinate pairs per located table.
SELECT 'grid_cells' AS dataset, min(latitude) FILTER (WHERE NOT isnan(latitude)) AS lat_min, max(latitude) FILTER (WHERE NOT isnan(latitude)) AS lat_max, min(longitude) FILTER (WHERE NOT isnan(longitude)) AS lon_min, max(longitude) FILTER (WHERE NOT isnan(longitude)) AS lon_max, (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM grid_cells)) AS distinct_pairs FROM grid_cells
UNION ALL SELECT 'station_daily' AS dataset, min(latitude) FILTER (WHERE NOT isnan(latitude)) AS lat_min, max(latitude) FILTER (WHERE NOT isnan(latitude)) AS lat_max, min(longitude) FILTER (WHERE NOT isnan(longitude)) AS lon_min, max(longitude) FILTER (WHERE NOT isnan(longitude)) AS lon_max, (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM station_daily)) AS distinct_pairs FROM station_daily
UNION ALL SELECT 'flood_events' AS dataset, min(latitude) FILTER (WHERE NOT isnan(latitude)) AS lat_min, max(latitude) FILTER (WHERE NOT isnan(latitude)) AS lat_max, min(longitude) FILTER (WHERE NOT isnan(longitude)) AS lon_min, max(longitude) FILTER (WHERE NOT isnan(longitude)) AS lon_max, (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM flood_events)) AS distinct_pairs FROM flood_events
UNION ALL SELECT 'forecast_payloads' AS dataset, min(latitude) FILTER (WHERE NOT isnan(latitude)) AS lat_min, max(latitude) FILTER (WHERE NOT isnan(latitude)) AS lat_max, min(longitude) FILTER (WHERE NOT isnan(longitude)) AS lon_min, max(longitude) FILTER (WHERE NOT isnan(longitude)) AS lon_max, (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM forecast_payloads)) AS distinct_pairs FROM forecast_payloads
