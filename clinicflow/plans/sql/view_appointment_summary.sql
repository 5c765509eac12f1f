WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1)
SELECT c.id_cita, p.nombre AS paciente, c.id_medico AS id_personalmedico, dp.nombre AS medico,
       c.fechahora, c.estado
FROM cur c
JOIN persona p ON p.id_persona = c.id_persona
JOIN personalmedico m ON m.id_personalmedico = c.id_medico
JOIN persona dp ON dp.id_persona = m.id_persona
