WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1),
g AS (SELECT date_trunc('month', fechahora)::DATE AS mes, estado, count(*) AS citas FROM cur GROUP BY 1, 2)
SELECT mes, estado, citas, CAST(citas AS DOUBLE) / sum(citas) OVER (PARTITION BY mes) AS proporcion FROM g
