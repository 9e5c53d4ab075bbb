-- Ten-bin calibration curve per stand-in model.
WITH @include(scores)@,
b AS (
  SELECT model, p, y,
         CAST((p > 0.1)::INT + (p > 0.2)::INT + (p > 0.3)::INT + (p > 0.4)::INT + (p > 0.5)::INT
              + (p > 0.6)::INT + (p > 0.7)::INT + (p > 0.8)::INT + (p > 0.9)::INT AS INTEGER) AS bin
  FROM scores
)
SELECT model, bin, count(*) AS n, avg(p) AS mean_p, avg(y) AS positive_rate FROM b GROUP BY model, bin
