-- Distinct values of small text columns.
SELECT 'grid_cells' AS dataset, 'country' AS "column", count(DISTINCT "country") AS distinct_values, CASE WHEN count(DISTINCT "country") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "country") <= 15 THEN list_sort(list(DISTINCT "country") FILTER (WHERE "country" IS NOT NULL)) END AS domain FROM grid_cells
UNION ALL SELECT 'grid_cells' AS dataset, 'region' AS "column", count(DISTINCT "region") AS distinct_values, CASE WHEN count(DISTINCT "region") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "region") <= 15 THEN list_sort(list(DISTINCT "region") FILTER (WHERE "region" IS NOT NULL)) END AS domain FROM grid_cells
UNION ALL SELECT 'grid_cells' AS dataset, 'place_name' AS "column", count(DISTINCT "place_name") AS distinct_values, CASE WHEN count(DISTINCT "place_name") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "place_name") <= 15 THEN list_sort(list(DISTINCT "place_name") FILTER (WHERE "place_name" IS NOT NULL)) END AS domain FROM grid_cells
UNION ALL SELECT 'rain_daily' AS dataset, 'date' AS "column", count(DISTINCT "date") AS distinct_values, CASE WHEN count(DISTINCT "date") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "date") <= 15 THEN list_sort(list(DISTINCT "date") FILTER (WHERE "date" IS NOT NULL)) END AS domain FROM rain_daily
UNION ALL SELECT 'land_daily' AS dataset, 'date' AS "column", count(DISTINCT "date") AS distinct_values, CASE WHEN count(DISTINCT "date") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "date") <= 15 THEN list_sort(list(DISTINCT "date") FILTER (WHERE "date" IS NOT NULL)) END AS domain FROM land_daily
UNION ALL SELECT 'land_daily' AS dataset, 'geo' AS "column", count(DISTINCT "geo") AS distinct_values, CASE WHEN count(DISTINCT "geo") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "geo") <= 15 THEN list_sort(list(DISTINCT "geo") FILTER (WHERE "geo" IS NOT NULL)) END AS domain FROM land_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'date' AS "column", count(DISTINCT "date") AS distinct_values, CASE WHEN count(DISTINCT "date") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "date") <= 15 THEN list_sort(list(DISTINCT "date") FILTER (WHERE "date" IS NOT NULL)) END AS domain FROM atmos_daily
UNION ALL SELECT 'atmos_daily' AS dataset, 'geo' AS "column", count(DISTINCT "geo") AS distinct_values, CASE WHEN count(DISTINCT "geo") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "geo") <= 15 THEN list_sort(list(DISTINCT "geo") FILTER (WHERE "geo" IS NOT NULL)) END AS domain FROM atmos_daily
UNION ALL SELECT 'station_daily' AS dataset, 'date' AS "column", count(DISTINCT "date") AS distinct_values, CASE WHEN count(DISTINCT "date") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "date") <= 15 THEN list_sort(list(DISTINCT "date") FILTER (WHERE "date" IS NOT NULL)) END AS domain FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'state' AS "column", count(DISTINCT "state") AS distinct_values, CASE WHEN count(DISTINCT "state") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "state") <= 15 THEN list_sort(list(DISTINCT "state") FILTER (WHERE "state" IS NOT NULL)) END AS domain FROM station_daily
UNION ALL SELECT 'station_daily' AS dataset, 'city' AS "column", count(DISTINCT "city") AS distinct_values, CASE WHEN count(DISTINCT "city") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "city") <= 15 THEN list_sort(list(DISTINCT "city") FILTER (WHERE "city" IS NOT NULL)) END AS domain FROM station_daily
UNION ALL SELECT 'point_files' AS dataset, 'file_path' AS "column", count(DISTINCT "file_path") AS distinct_values, CASE WHEN count(DISTINCT "file_path") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "file_path") <= 15 THEN list_sort(list(DISTINCT "file_path") FILTER (WHERE "file_path" IS NOT NULL)) END AS domain FROM point_files
UNION ALL SELECT 'point_files' AS dataset, 'content' AS "column", count(DISTINCT "content") AS distinct_values, CASE WHEN count(DISTINCT "content") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "content") <= 15 THEN list_sort(list(DISTINCT "content") FILTER (WHERE "content" IS NOT NULL)) END AS domain FROM point_files
UNION ALL SELECT 'checksum_manifest' AS dataset, 'file_path' AS "column", count(DISTINCT "file_path") AS distinct_values, CASE WHEN count(DISTINCT "file_path") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "file_path") <= 15 THEN list_sort(list(DISTINCT "file_path") FILTER (WHERE "file_path" IS NOT NULL)) END AS domain FROM checksum_manifest
UNION ALL SELECT 'checksum_manifest' AS dataset, 'sha256' AS "column", count(DISTINCT "sha256") AS distinct_values, CASE WHEN count(DISTINCT "sha256") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "sha256") <= 15 THEN list_sort(list(DISTINCT "sha256") FILTER (WHERE "sha256" IS NOT NULL)) END AS domain FROM checksum_manifest
UNION ALL SELECT 'flood_events' AS dataset, 'system_index' AS "column", count(DISTINCT "system_index") AS distinct_values, CASE WHEN count(DISTINCT "system_index") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "system_index") <= 15 THEN list_sort(list(DISTINCT "system_index") FILTER (WHERE "system_index" IS NOT NULL)) END AS domain FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'country' AS "column", count(DISTINCT "country") AS distinct_values, CASE WHEN count(DISTINCT "country") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "country") <= 15 THEN list_sort(list(DISTINCT "country") FILTER (WHERE "country" IS NOT NULL)) END AS domain FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'country_code' AS "column", count(DISTINCT "country_code") AS distinct_values, CASE WHEN count(DISTINCT "country_code") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "country_code") <= 15 THEN list_sort(list(DISTINCT "country_code") FILTER (WHERE "country_code" IS NOT NULL)) END AS domain FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'gfd_country_name' AS "column", count(DISTINCT "gfd_country_name") AS distinct_values, CASE WHEN count(DISTINCT "gfd_country_name") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "gfd_country_name") <= 15 THEN list_sort(list(DISTINCT "gfd_country_name") FILTER (WHERE "gfd_country_name" IS NOT NULL)) END AS domain FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'glide_index' AS "column", count(DISTINCT "glide_index") AS distinct_values, CASE WHEN count(DISTINCT "glide_index") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "glide_index") <= 15 THEN list_sort(list(DISTINCT "glide_index") FILTER (WHERE "glide_index" IS NOT NULL)) END AS domain FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'main_cause' AS "column", count(DISTINCT "main_cause") AS distinct_values, CASE WHEN count(DISTINCT "main_cause") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "main_cause") <= 15 THEN list_sort(list(DISTINCT "main_cause") FILTER (WHERE "main_cause" IS NOT NULL)) END AS domain FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'other_country' AS "column", count(DISTINCT "other_country") AS distinct_values, CASE WHEN count(DISTINCT "other_country") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "other_country") <= 15 THEN list_sort(list(DISTINCT "other_country") FILTER (WHERE "other_country" IS NOT NULL)) END AS domain FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'primary_country' AS "column", count(DISTINCT "primary_country") AS distinct_values, CASE WHEN count(DISTINCT "primary_country") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "primary_country") <= 15 THEN list_sort(list(DISTINCT "primary_country") FILTER (WHERE "primary_country" IS NOT NULL)) END AS domain FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'validation_type' AS "column", count(DISTINCT "validation_type") AS distinct_values, CASE WHEN count(DISTINCT "validation_type") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "validation_type") <= 15 THEN list_sort(list(DISTINCT "validation_type") FILTER (WHERE "validation_type" IS NOT NULL)) END AS domain FROM flood_events
UNION ALL SELECT 'flood_events' AS dataset, 'geo' AS "column", count(DISTINCT "geo") AS distinct_values, CASE WHEN count(DISTINCT "geo") = 0 THEN CAST([] AS VARCHAR[]) WHEN count(DISTINCT "geo") <= 15 THEN list_sort(list(DISTINCT "geo") FILTER (WHERE "geo" IS NOT NULL)) END AS domain FROM flood_events
