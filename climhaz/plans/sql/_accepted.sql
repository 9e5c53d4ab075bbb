reasons AS (
  SELECT *,
         CASE WHEN latitude IS NULL OR isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 'bad_latitude'
              WHEN longitude IS NULL OR isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'bad_longitude'
              WHEN hourly IS NULL THEN 'no_hourly'
              WHEN hourly.time IS NULL THEN 'no_time'
              WHEN hourly.temperature_2m IS NULL OR len(hourly.temperature_2m) <> len(hourly.time) OR hourly.relative_humidity_2m IS NULL OR len(hourly.relative_humidity_2m) <> len(hourly.time) OR hourly.dew_point_2m IS NULL OR len(hourly.dew_point_2m) <> len(hourly.time) OR hourly.precipitation IS NULL OR len(hourly.precipitation) <> len(hourly.time) OR hourly.surface_pressure IS NULL OR len(hourly.surface_pressure) <> len(hourly.time) OR hourly.wind_speed_10m IS NULL OR len(hourly.wind_speed_10m) <> len(hourly.time) OR hourly.wind_direction_10m IS NULL OR len(hourly.wind_direction_10m) <> len(hourly.time) OR hourly.soil_moisture_0_to_1cm IS NULL OR len(hourly.soil_moisture_0_to_1cm) <> len(hourly.time) OR hourly.runoff IS NULL OR len(hourly.runoff) <> len(hourly.time) OR hourly.evapotranspiration IS NULL OR len(hourly.evapotranspiration) <> len(hourly.time) THEN 'bad_array' END AS reason
  FROM forecast_payloads
),
acc AS (SELECT DISTINCT ON (payload_id) * FROM reasons WHERE reason IS NULL),
hrs AS (
  SELECT payload_id, cell_id, issued_at, i - 1 AS hour_index, hourly.time[i] AS time_text,
         hourly.temperature_2m[i] AS temperature_2m, hourly.relative_humidity_2m[i] AS relative_humidity_2m, hourly.dew_point_2m[i] AS dew_point_2m, hourly.precipitation[i] AS precipitation, hourly.surface_pressure[i] AS surface_pressure, hourly.wind_speed_10m[i] AS wind_speed_10m, hourly.wind_direction_10m[i] AS wind_direction_10m, hourly.soil_moisture_0_to_1cm[i] AS soil_moisture_0_to_1cm, hourly.runoff[i] AS runoff, hourly.evapotranspiration[i] AS evapotranspiration
  FROM (SELECT *, unnest(generate_series(1, len(hourly.time))) AS i FROM acc)
),
daily AS (
  SELECT payload_id, cell_id, issued_at, CAST(substr(time_text, 1, 10) AS DATE) AS local_date,
         coalesce(sum(precipitation), 0.0) AS precipitation, coalesce(sum(runoff), 0.0) AS runoff,
         coalesce(sum(evapotranspiration), 0.0) AS evapotranspiration,
         avg(temperature_2m) AS temperature_mean, min(temperature_2m) AS temperature_min, max(temperature_2m) AS temperature_max,
         avg(dew_point_2m) AS dew_point_mean, min(dew_point_2m) AS dew_point_min, max(dew_point_2m) AS dew_point_max,
         avg(soil_moisture_0_to_1cm) AS soil_moisture, avg(surface_pressure) AS surface_pressure,
         avg(wind_speed_10m) AS wind_speed,
         avg(-wind_speed_10m * sin(radians(wind_direction_10m))) AS u_component,
         avg(-wind_speed_10m * cos(radians(wind_direction_10m))) AS v_component
  FROM hrs GROUP BY payload_id, cell_id, issued_at, CAST(substr(time_text, 1, 10) AS DATE)
)
