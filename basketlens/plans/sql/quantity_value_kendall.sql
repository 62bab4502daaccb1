WITH r AS (SELECT quantity::DOUBLE AS x, net_value_dkk AS y FROM order_lines
           WHERE quantity IS NOT NULL AND net_value_dkk IS NOT NULL),
cells AS (SELECT x, y, count(*)::DOUBLE AS c FROM r GROUP BY 1, 2),
s AS (SELECT sum(a.c * b.c * sign(a.x - b.x) * sign(a.y - b.y)) / 2 AS s FROM cells a, cells b),
t AS (SELECT count(*)::DOUBLE AS n FROM r),
tx AS (SELECT sum(c * (c - 1) / 2) AS tx FROM (SELECT count(*)::DOUBLE AS c FROM r GROUP BY x)),
ty AS (SELECT sum(c * (c - 1) / 2) AS ty FROM (SELECT count(*)::DOUBLE AS c FROM r GROUP BY y))
SELECT t.n::BIGINT AS n,
       CASE WHEN t.n >= 2 AND (t.n * (t.n - 1) / 2 - tx.tx) * (t.n * (t.n - 1) / 2 - ty.ty) > 0
            THEN s.s / sqrt((t.n * (t.n - 1) / 2 - tx.tx) * (t.n * (t.n - 1) / 2 - ty.ty)) END AS kendall_tau_b
FROM s, t, tx, ty
