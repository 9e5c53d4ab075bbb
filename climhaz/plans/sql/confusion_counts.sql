-- Confusion counts of the stand-in scores at cutoff 0.5.
WITH @include(confusion)@
SELECT cell_id, model, tp, fp, fn, tn,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS tpr_norm,
       CASE WHEN tn + fp = 0 THEN NULL ELSE tn / (tn + fp) END AS tnr_norm
FROM conf
