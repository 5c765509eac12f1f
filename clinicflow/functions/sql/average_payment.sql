WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1), d AS (SELECT DISTINCT * FROM detallecita),
t AS (SELECT c.id_persona, sum(CAST(round(d.pago * 100) AS HUGEINT)) AS cents, count(*) AS n
      FROM d JOIN cur c ON c.id_cita = d.id_cita GROUP BY 1)
SELECT p.id_persona,
       CASE WHEN t.n IS NULL THEN CAST(0 AS DECIMAL(14,6))
            ELSE CAST(CAST((2 * t.cents * 10000 + t.n) // (2 * t.n) AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6))
       END AS promedio
FROM persona p LEFT JOIN t ON t.id_persona = p.id_persona
