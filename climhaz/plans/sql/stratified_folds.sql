-- Five unshuffled class-stratified folds of the compound target.
WITH @include(labels)@,
t AS (SELECT cell_id, date, compound_target FROM labels WHERE date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31'),
r AS (SELECT *, row_number() OVER (PARTITION BY compound_target ORDER BY date, cell_id) - 1 AS rnk FROM t),
c AS (SELECT count(*) FILTER (WHERE compound_target = 0) AS n0, count(*) FILTER (WHERE compound_target = 1) AS n1 FROM t),
pos AS (SELECT 0 AS y, j FROM c, range(0, (SELECT n0 FROM c)) AS g(j)
        UNION ALL SELECT 1, j FROM c, range((SELECT n0 FROM c), (SELECT n0 + n1 FROM c)) AS g(j)),
sz AS (SELECT y, j % 5 AS i, count(*) AS a FROM pos GROUP BY y, j % 5),
cum AS (SELECT y, i, sum(a) OVER (PARTITION BY y ORDER BY i) AS upto FROM sz)
SELECT r.cell_id, r.date, r.compound_target, CAST(min(cum.i) AS INTEGER) AS fold
FROM r JOIN cum ON cum.y = r.compound_target AND r.rnk < cum.upto
GROUP BY r.cell_id, r.date, r.compound_target
