-- Precision, recall and F1 per run at every distinct score threshold.
WITH v AS (
    SELECT DISTINCT score_id, run_id, label, score FROM bin_scores
    WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
),
s AS (
    SELECT run_id, score, sum(CASE WHEN label > 0.5 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label > 0.5 THEN 0 ELSE 1 END) AS neg
    FROM v GROUP BY run_id, score
),
c AS (
    SELECT run_id, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY run_id) AS total_pos
    FROM s WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
p AS (
    SELECT run_id, score AS threshold, tp::DOUBLE / (tp + fp) AS precision,
           CASE WHEN total_pos = 0 THEN 0.0 ELSE tp::DOUBLE / total_pos END AS recall
    FROM c
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM p
