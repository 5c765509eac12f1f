WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1), d AS (SELECT DISTINCT * FROM detallecita)
SELECT d.id_detallecita, p.nombre AS paciente, dp.nombre AS medico, d.motivo, d.pago
FROM d
JOIN cur c ON c.id_cita = d.id_cita
JOIN persona p ON p.id_persona = c.id_persona
JOIN personalmedico m ON m.id_personalmedico = c.id_medico
JOIN persona dp ON dp.id_persona = m.id_persona
