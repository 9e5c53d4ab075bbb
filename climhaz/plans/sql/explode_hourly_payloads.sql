-- One row per accepted payload and hour.
WITH @include(accepted)@
SELECT payload_id, cell_id, issued_at, CAST(hour_index AS INTEGER) AS hour_index,
       strptime(time_text, '%Y-%m-%dT%H:%M') AS local_time, temperature_2m, relative_humidity_2m, dew_point_2m, precipitation, surface_pressure, wind_speed_10m, wind_direction_10m, soil_moisture_0_to_1cm, runoff, evapotranspiration
FROM hrs
