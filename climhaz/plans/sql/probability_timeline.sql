-- Test-period stand-in probabilities with event markers.
WITH @include(scores)@
SELECT cell_id, date, model, p, y, CASE WHEN y = 1 THEN 1.0 END AS event_marker
FROM scores WHERE date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
