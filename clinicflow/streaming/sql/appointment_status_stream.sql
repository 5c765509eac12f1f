WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1)
SELECT id_cita, id_persona, id_medico, estado, fechahora, registrado FROM cur
