-- Precision-recall points and trapezoid area of the stand-in scores.
WITH @include(scores)@, @include(curves)@
SELECT r.cell_id, r.model, r.threshold, r.recall, r.precision, a.pr_auc
FROM (SELECT cell_id, model, score AS threshold, recall, precision FROM prk
      UNION ALL SELECT DISTINCT cell_id, model, NULL, 0.0, 1.0 FROM prk) r
JOIN prauc a ON r.cell_id = a.cell_id AND r.model = a.model
