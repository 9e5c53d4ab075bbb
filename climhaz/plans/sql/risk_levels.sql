-- Risk levels of model a's probability for each hazard.
WITH @include(scores)@,
h AS (SELECT * FROM (VALUES ('flood', 0.3, 0.6, 0.85), ('heatwave', 0.2, 0.5, 0.8), ('compound', 0.1, 0.3, 0.6))
      AS t(hazard, lo, mid, hi))
SELECT w.cell_id, w.date, h.hazard, w.p_a AS p,
       CASE WHEN w.p_a >= h.hi THEN 'High' WHEN w.p_a >= h.mid THEN 'Medium' WHEN w.p_a >= h.lo THEN 'Low'
            ELSE 'Minimal' END AS level
FROM wide w, h
