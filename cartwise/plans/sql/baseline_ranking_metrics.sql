WITH timed AS (SELECT DISTINCT * FROM interactions WHERE "timestamp" IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY "timestamp", id) AS rn, count(*) OVER () AS n_all FROM timed),
train AS (SELECT * FROM ranked WHERE rn <= floor(0.8 * n_all)),
test AS (SELECT * FROM ranked WHERE rn > floor(0.8 * n_all)),
truth AS (SELECT DISTINCT user_id, product_id FROM test WHERE action IN ('add_to_cart', 'purchase')),
users AS (SELECT DISTINCT user_id FROM truth),
pop AS (
  SELECT product_id, coalesce(sum(CASE action WHEN 'search' THEN 1 WHEN 'view' THEN 2 WHEN 'click' THEN 2
                                        WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 4 END), 0) AS popularity
  FROM train GROUP BY product_id
),
bought AS (SELECT DISTINCT user_id, product_id FROM train WHERE action = 'purchase'),
lists AS (
  SELECT * FROM (
    SELECT u.user_id, p.product_id,
           row_number() OVER (PARTITION BY u.user_id ORDER BY p.popularity DESC, p.product_id) AS pos
    FROM users u CROSS JOIN pop p
    WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = u.user_id AND b.product_id = p.product_id)
  ) WHERE pos <= 10
),
rel AS (SELECT user_id, count(*) AS n_rel FROM truth GROUP BY user_id),
rec AS (SELECT user_id, count(*) AS n_rec FROM lists GROUP BY user_id),
hits AS (
  SELECT l.user_id, count(*) AS hits, sum(1.0 / log2(l.pos + 1)) AS dcg, min(l.pos) AS first_hit
  FROM lists l JOIN truth t ON l.user_id = t.user_id AND l.product_id = t.product_id GROUP BY l.user_id
),
m AS (
  SELECT u.user_id, CAST(r.n_rel AS INTEGER) AS n_relevant, CAST(coalesce(c.n_rec, 0) AS INTEGER) AS n_recommended,
         coalesce(h.hits, 0) / 10.0 AS precision, coalesce(h.hits, 0) / r.n_rel AS recall,
         coalesce(h.dcg, 0) AS dcg, h.first_hit, coalesce(h.hits, 0) AS hits,
         (SELECT sum(1.0 / log2(i + 1)) FROM range(1, least(r.n_rel, 10) + 1) t(i)) AS idcg
  FROM users u JOIN rel r USING (user_id) LEFT JOIN rec c USING (user_id) LEFT JOIN hits h USING (user_id)
)
SELECT user_id, n_relevant, n_recommended, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       dcg / idcg AS ndcg, CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END AS hit_rate,
       coalesce(1.0 / first_hit, 0.0) AS mrr
FROM m
