-- Best and runner-up stand-in model per cell.
WITH @include(scoreboard)@,
r AS (SELECT cell_id, model, (f1 + roc_auc) / 2 AS score,
             row_number() OVER (PARTITION BY cell_id ORDER BY (f1 + roc_auc) / 2 DESC, model ASC) AS rank
      FROM board)
SELECT cell_id, CAST(rank AS INTEGER) AS rank, model, score FROM r WHERE rank <= 2
