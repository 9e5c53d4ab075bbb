-- Mean F1, ROC-AUC and recall per stand-in model over cells.
WITH @include(scoreboard)@
SELECT model, count(*) AS cells, avg(f1) AS mean_f1, avg(roc_auc) AS mean_roc_auc, avg(recall) AS mean_recall
FROM board GROUP BY model
