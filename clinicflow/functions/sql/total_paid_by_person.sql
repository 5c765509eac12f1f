WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1), d AS (SELECT DISTINCT * FROM detallecita)
SELECT p.id_persona,
       CAST(coalesce((SELECT sum(d.pago) FROM d JOIN cur c ON c.id_cita = d.id_cita
                      WHERE c.id_persona = p.id_persona), 0) AS DECIMAL(20,2)) AS total
FROM persona p
