-- Flood, heat and event tags from table and column names.
WITH n AS (
  SELECT table_name AS dataset, lower(table_name || ' ' || string_agg(column_name, ' ' ORDER BY column_index)) AS t
  FROM duckdb_columns()
  WHERE table_name IN ('grid_cells', 'rain_daily', 'land_daily', 'atmos_daily', 'station_daily', 'point_files',
                       'checksum_manifest', 'flood_events', 'forecast_payloads')
  GROUP BY table_name
)
SELECT dataset, 'flood' AS tag FROM n WHERE regexp_matches(t, 'flood|rain|precipitation|runoff|soil|moisture|prectot')
UNION ALL SELECT dataset, 'heat' FROM n WHERE regexp_matches(t, 'heat|temperature|t2m|temp|evaporation|humidity|wind|rh2m')
UNION ALL SELECT dataset, 'event' FROM n WHERE contains(lower(dataset), 'event')
