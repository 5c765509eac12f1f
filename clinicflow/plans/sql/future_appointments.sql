WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1)
SELECT c.id_cita, p.nombre, c.fechahora
FROM cur c JOIN persona p ON p.id_persona = c.id_persona
WHERE c.fechahora > TIMESTAMP '2026-06-30 00:00:00'
ORDER BY c.fechahora, c.id_cita
