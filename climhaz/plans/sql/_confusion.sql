@include(scores)@,
conf AS (
  SELECT cell_id, model,
         count(*) FILTER (WHERE p > 0.5 AND y = 1) AS tp,
         count(*) FILTER (WHERE p > 0.5 AND y = 0) AS fp,
         count(*) FILTER (WHERE p <= 0.5 AND y = 1) AS fn,
         count(*) FILTER (WHERE p <= 0.5 AND y = 0) AS tn
  FROM scores GROUP BY cell_id, model
),
cm AS (
  SELECT *,
         CASE WHEN tp + fp + fn + tn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
         CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS specificity,
         CASE WHEN CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0
              ELSE (CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn)
                   / sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
  FROM conf
),
cutm AS (
  SELECT *, recall AS sensitivity,
         CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (recall + specificity) / 2
              WHEN tp + fn > 0 THEN recall ELSE specificity END AS balanced_accuracy
  FROM cm
)
