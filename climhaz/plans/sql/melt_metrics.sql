-- The scoreboard as long metric rows.
WITH @include(scoreboard)@
SELECT cell_id, model, metric, value FROM (
  UNPIVOT (SELECT cell_id, model, accuracy, precision, recall, f1, balanced_accuracy, specificity, sensitivity,
                  roc_auc, pr_auc, average_precision, mcc, brier FROM board)
  ON accuracy, precision, recall, f1, balanced_accuracy, specificity, sensitivity, roc_auc, pr_auc,
     average_precision, mcc, brier
  INTO NAME metric VALUE value)
