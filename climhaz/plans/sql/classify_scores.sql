-- Class predictions and flood risk bands of the stand-in scores.
WITH @include(scores)@
SELECT cell_id, date, model, p, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS pred,
       CASE WHEN p >= 0.85 THEN 'High' WHEN p >= 0.6 THEN 'Medium' WHEN p >= 0.3 THEN 'Low' ELSE 'Minimal' END AS band
FROM scores
