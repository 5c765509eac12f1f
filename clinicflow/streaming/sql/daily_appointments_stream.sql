WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1)
SELECT CAST(fechahora AS DATE) AS dia, estado, count(*) AS citas FROM cur GROUP BY 1, 2
