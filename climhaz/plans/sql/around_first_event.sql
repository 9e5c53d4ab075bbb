-- Test scores within 30 days of the first positive test day.
WITH @include(scores)@,
t AS (SELECT * FROM scores WHERE date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'),
f AS (SELECT cell_id, model, min(date) FILTER (WHERE y = 1) AS first FROM t GROUP BY cell_id, model)
SELECT t.cell_id, t.model, t.date, t.p, t.y
FROM t JOIN f ON t.cell_id = f.cell_id AND t.model = f.model
WHERE f.first IS NULL OR t.date BETWEEN f.first - INTERVAL 30 DAY AND f.first + INTERVAL 30 DAY
