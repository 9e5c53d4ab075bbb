@include(confusion)@, @include(curves)@,
board AS (
  SELECT c.cell_id, c.model, ap.positives, ap.negatives, c.accuracy, c.precision, c.recall, c.f1,
         c.balanced_accuracy, c.specificity, c.sensitivity, r.roc_auc, coalesce(pa.pr_auc, 0.0) AS pr_auc,
         ap.average_precision, c.mcc, b.brier
  FROM cutm c
  JOIN ap ON c.cell_id = ap.cell_id AND c.model = ap.model
  JOIN rocauc r ON c.cell_id = r.cell_id AND c.model = r.model
  LEFT JOIN prauc pa ON c.cell_id = pa.cell_id AND c.model = pa.model
  JOIN (SELECT cell_id, model, avg((p - y) * (p - y)) AS brier FROM scores GROUP BY cell_id, model) b
    ON c.cell_id = b.cell_id AND c.model = b.model
)
