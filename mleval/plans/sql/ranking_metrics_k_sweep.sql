-- MAP@k, precision@k, recall@k and NDCG@k per run for k in 1, 3, 5, 10, 20.
WITH v AS (SELECT DISTINCT query_id, run_id, label, prediction FROM rank_lists WHERE label IS NOT NULL AND prediction IS NOT NULL),
q AS (SELECT query_id, run_id, len(list_distinct(label)) AS r FROM v),
p AS (SELECT query_id, unnest(prediction) AS item, generate_subscripts(prediction, 1) AS pos, label FROM v),
h AS (SELECT query_id, pos, CASE WHEN list_contains(label, item) THEN 1 ELSE 0 END AS hit FROM p),
c AS (SELECT *, sum(hit) OVER (PARTITION BY query_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hh FROM h),
ks AS (SELECT unnest([1, 3, 5, 10, 20]) AS k),
qk AS (SELECT q.*, ks.k FROM q CROSS JOIN ks),
s AS (
    SELECT qk.query_id, qk.k,
           sum(CASE WHEN c.pos <= qk.k THEN c.hit * c.hh::DOUBLE / c.pos ELSE 0 END) AS ap_k,
           sum(CASE WHEN c.pos <= qk.k THEN c.hit ELSE 0 END) AS hits_k,
           sum(CASE WHEN c.pos <= qk.k THEN c.hit / ln(c.pos + 1) ELSE 0 END) AS dcg_k
    FROM qk JOIN c ON c.query_id = qk.query_id GROUP BY qk.query_id, qk.k
),
rowscore AS (
    SELECT qk.run_id, qk.k,
           CASE WHEN r = 0 THEN 0.0 ELSE coalesce(ap_k, 0) / least(r, qk.k) END AS map_k,
           CASE WHEN r = 0 THEN 0.0 ELSE coalesce(hits_k, 0)::DOUBLE / qk.k END AS prec_k,
           CASE WHEN r = 0 THEN 0.0 ELSE coalesce(hits_k, 0)::DOUBLE / r END AS rec_k,
           CASE WHEN r = 0 THEN 0.0 ELSE coalesce(dcg_k, 0) / list_sum(list_transform(range(1, least(r, qk.k) + 1), lambda j: 1.0 / ln(j + 1))) END AS ndcg_k
    FROM qk LEFT JOIN s ON s.query_id = qk.query_id AND s.k = qk.k
)
SELECT run_id, CAST(k AS INTEGER) AS k, avg(map_k) AS map_at_k, avg(prec_k) AS precision_at_k, avg(rec_k) AS recall_at_k, avg(ndcg_k) AS ndcg_at_k
FROM rowscore GROUP BY run_id, k
