-- Ranking metrics at k = 10 per run, from one row per recommended position.
WITH v AS (SELECT DISTINCT query_id, run_id, label, prediction FROM rank_lists WHERE label IS NOT NULL AND prediction IS NOT NULL),
q AS (SELECT query_id, run_id, len(list_distinct(label)) AS r FROM v),
p AS (SELECT query_id, unnest(prediction) AS item, generate_subscripts(prediction, 1) AS pos, label FROM v),
h AS (SELECT query_id, pos, CASE WHEN list_contains(label, item) THEN 1 ELSE 0 END AS hit FROM p),
c AS (SELECT *, sum(hit) OVER (PARTITION BY query_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hh FROM h),
s AS (
    SELECT query_id,
           sum(hit * hh::DOUBLE / pos) AS ap_all,
           sum(CASE WHEN pos <= 10 THEN hit * hh::DOUBLE / pos ELSE 0 END) AS ap_k,
           sum(CASE WHEN pos <= 10 THEN hit ELSE 0 END) AS hits_k,
           sum(CASE WHEN pos <= 10 THEN hit / ln(pos + 1) ELSE 0 END) AS dcg_k
    FROM c GROUP BY query_id
),
rowscore AS (
    SELECT q.run_id,
           CASE WHEN r = 0 THEN 0.0 ELSE coalesce(ap_all, 0) / r END AS map,
           CASE WHEN r = 0 THEN 0.0 ELSE coalesce(ap_k, 0) / least(r, 10) END AS map_k,
           CASE WHEN r = 0 THEN 0.0 ELSE coalesce(hits_k, 0) / 10.0 END AS prec_k,
           CASE WHEN r = 0 THEN 0.0 ELSE coalesce(dcg_k, 0) / list_sum(list_transform(range(1, least(r, 10) + 1), lambda j: 1.0 / ln(j + 1))) END AS ndcg_k,
           CASE WHEN r = 0 THEN 0.0 ELSE coalesce(hits_k, 0)::DOUBLE / r END AS rec_k
    FROM q LEFT JOIN s ON q.query_id = s.query_id
),
w AS (
    SELECT run_id, avg(map) AS meanAveragePrecision, avg(map_k) AS meanAveragePrecisionAtK, avg(prec_k) AS precisionAtK,
           avg(ndcg_k) AS ndcgAtK, avg(rec_k) AS recallAtK
    FROM rowscore GROUP BY run_id
)
SELECT run_id, 'eval/' || metric AS key, metric, CAST(NULL AS DOUBLE) AS label, value
FROM w UNPIVOT INCLUDE NULLS (value FOR metric IN (meanAveragePrecision, meanAveragePrecisionAtK, precisionAtK, ndcgAtK, recallAtK))
UNION ALL
SELECT run_id, 'k' AS key, 'k' AS metric, CAST(NULL AS DOUBLE) AS label, 10.0 AS value FROM w
