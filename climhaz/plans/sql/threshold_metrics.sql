-- Cutoff metrics of the stand-in scores.
WITH @include(confusion)@
SELECT cell_id, model, accuracy, precision, recall, sensitivity, f1, specificity, balanced_accuracy, mcc
FROM cutm
