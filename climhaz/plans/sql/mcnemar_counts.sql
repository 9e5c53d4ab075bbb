-- McNemar disagreement counts and chi-square of models a and b per cell.
WITH @include(scores)@,
c AS (
  SELECT cell_id,
         count(*) FILTER (WHERE ((p_a > 0.5)::INT = y) AND NOT ((p_b > 0.5)::INT = y)) AS b,
         count(*) FILTER (WHERE NOT ((p_a > 0.5)::INT = y) AND ((p_b > 0.5)::INT = y)) AS c
  FROM wide GROUP BY cell_id
),
x AS (SELECT *, CASE WHEN b + c > 0 THEN power(abs(b - c) - 1, 2) / (b + c) END AS chi2 FROM c)
SELECT cell_id, 'a' AS model_a, 'b' AS model_b, b, c, chi2 FROM x
