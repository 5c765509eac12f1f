WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1), d AS (SELECT DISTINCT * FROM detallecita),
t AS (SELECT c.id_persona, sum(d.pago) AS total FROM d JOIN cur c ON c.id_cita = d.id_cita GROUP BY 1),
r AS (SELECT total, row_number() OVER (ORDER BY total) AS rn, count(*) OVER () AS n FROM t),
k AS (SELECT CAST(range AS INTEGER) AS decil FROM range(1, 10))
SELECT k.decil, CAST((SELECT min(total) FROM r WHERE r.rn * 10 >= k.decil * r.n) AS DECIMAL(20,2)) AS valor
FROM k
