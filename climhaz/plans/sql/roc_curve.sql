-- ROC points and area of the stand-in scores.
WITH @include(scores)@, @include(curves)@
SELECT r.cell_id, r.model, r.threshold, r.fpr, r.tpr, a.roc_auc
FROM (SELECT cell_id, model, score AS threshold, fpr, tpr FROM roc
      UNION ALL SELECT DISTINCT cell_id, model, NULL, 0.0, 0.0 FROM roc) r
JOIN rocauc a ON r.cell_id = a.cell_id AND r.model = a.model
