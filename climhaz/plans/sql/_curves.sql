pts AS (
  SELECT cell_id, model, p AS score, sum(y) AS pos, count(*) - sum(y) AS neg
  FROM scores GROUP BY cell_id, model, p
),
cum AS (
  SELECT *,
         sum(pos) OVER (PARTITION BY cell_id, model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (PARTITION BY cell_id, model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER (PARTITION BY cell_id, model) AS bigp,
         sum(neg) OVER (PARTITION BY cell_id, model) AS bign
  FROM pts
),
roc AS (
  SELECT *, CASE WHEN bign = 0 THEN 0 ELSE fp / bign END AS fpr,
            CASE WHEN bigp = 0 THEN 0 ELSE tp / bigp END AS tpr
  FROM cum
),
rocauc AS (
  SELECT cell_id, model,
         CASE WHEN max(bigp) > 0 AND max(bign) > 0
              THEN sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2) ELSE 0 END AS roc_auc
  FROM (SELECT *, lag(fpr, 1, 0) OVER (PARTITION BY cell_id, model ORDER BY score DESC) AS prev_fpr,
               lag(tpr, 1, 0) OVER (PARTITION BY cell_id, model ORDER BY score DESC) AS prev_tpr FROM roc)
  GROUP BY cell_id, model
),
prp AS (
  SELECT *, tp / bigp AS recall, tp / (tp + fp) AS precision,
         lag(tp, 1, 0) OVER (PARTITION BY cell_id, model ORDER BY score DESC) AS prev_tp
  FROM cum WHERE bigp > 0
),
prk AS (
  SELECT *, lag(recall, 1, 0) OVER (PARTITION BY cell_id, model ORDER BY score DESC) AS prev_recall,
            lag(precision, 1, 1) OVER (PARTITION BY cell_id, model ORDER BY score DESC) AS prev_precision
  FROM prp WHERE prev_tp < bigp
),
prauc AS (
  SELECT cell_id, model, sum((recall - prev_recall) * (precision + prev_precision) / 2) AS pr_auc
  FROM prk GROUP BY cell_id, model
),
ap AS (
  SELECT cell_id, model,
         CASE WHEN max(bigp) = 0 THEN 0 ELSE sum(pos / bigp * tp / (tp + fp)) END AS average_precision,
         max(bigp) AS positives, max(bign) AS negatives
  FROM cum GROUP BY cell_id, model
)
