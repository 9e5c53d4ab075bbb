-- Both stand-in models side by side, one row per cell and day.
WITH @include(scores)@,
r AS (SELECT *, row_number() OVER (PARTITION BY cell_id, date ORDER BY tmax DESC, tavg DESC, dew DESC) AS rn FROM wide)
SELECT cell_id, date, y, p_a, p_b FROM r WHERE rn = 1
