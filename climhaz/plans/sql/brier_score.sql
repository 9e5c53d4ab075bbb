-- Brier score of the stand-in scores.
WITH @include(scores)@
SELECT cell_id, model, count(*) AS n, avg((p - y) * (p - y)) AS brier FROM scores GROUP BY cell_id, model
