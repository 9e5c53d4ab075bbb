-- Rows minus distinct rows per raw table.
SELECT 'grid_cells' AS dataset, (SELECT count(*) FROM grid_cells) AS rows, (SELECT count(*) FROM grid_cells) - (SELECT count(*) FROM (SELECT DISTINCT * FROM grid_cells)) AS duplicate_rows
UNION ALL SELECT 'rain_daily' AS dataset, (SELECT count(*) FROM rain_daily) AS rows, (SELECT count(*) FROM rain_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rain_daily)) AS duplicate_rows
UNION ALL SELECT 'land_daily' AS dataset, (SELECT count(*) FROM land_daily) AS rows, (SELECT count(*) FROM land_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM land_daily)) AS duplicate_rows
UNION ALL SELECT 'atmos_daily' AS dataset, (SELECT count(*) FROM atmos_daily) AS rows, (SELECT count(*) FROM atmos_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM atmos_daily)) AS duplicate_rows
UNION ALL SELECT 'station_daily' AS dataset, (SELECT count(*) FROM station_daily) AS rows, (SELECT count(*) FROM station_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM station_daily)) AS duplicate_rows
UNION ALL SELECT 'point_files' AS dataset, (SELECT count(*) FROM point_files) AS rows, (SELECT count(*) FROM point_files) - (SELECT count(*) FROM (SELECT DISTINCT * FROM point_files)) AS duplicate_rows
UNION ALL SELECT 'checksum_manifest' AS dataset, (SELECT count(*) FROM checksum_manifest) AS rows, (SELECT count(*) FROM checksum_manifest) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checksum_manifest)) AS duplicate_rows
UNION ALL SELECT 'flood_events' AS dataset, (SELECT count(*) FROM flood_events) AS rows, (SELECT count(*) FROM flood_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flood_events)) AS duplicate_rows
UNION ALL SELECT 'forecast_payloads' AS dataset, (SELECT count(*) FROM forecast_payloads) AS rows, (SELECT count(*) FROM forecast_payloads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM forecast_payloads)) AS duplicate_rows
