-- Rows, positives and class weights per split and target.
WITH @include(labels)@,
s AS (
  SELECT *, CASE WHEN date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31' THEN 'train'
                 WHEN date BETWEEN DATE '2013-01-01' AND DATE '2015-12-31' THEN 'validation'
                 WHEN date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' THEN 'test' END AS split
  FROM labels
),
l AS (
  SELECT split, 'flood' AS target, flood_target AS y FROM s WHERE split IS NOT NULL
  UNION ALL SELECT split, 'heatwave', heatwave_target FROM s WHERE split IS NOT NULL
  UNION ALL SELECT split, 'compound', compound_target FROM s WHERE split IS NOT NULL
),
a AS (SELECT split, target, count(*) AS rows, sum(y) AS positives FROM l GROUP BY 1, 2)
SELECT split, target, rows, positives, rows - positives AS negatives,
       (rows - positives) / (positives + 0.00001) AS pos_weight,
       CASE WHEN positives = 0 THEN NULL ELSE rows / (2.0 * positives) END AS weight_positive,
       CASE WHEN rows - positives = 0 THEN NULL ELSE rows / (2.0 * (rows - positives)) END AS weight_negative
FROM a
