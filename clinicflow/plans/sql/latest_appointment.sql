WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1),
last AS (SELECT id_persona, max(fechahora) AS ultima FROM cur GROUP BY id_persona)
SELECT c.id_cita, p.nombre AS paciente, p.apellidopaterno, c.fechahora AS fechacita,
       dp.nombre AS medico, c.estado
FROM cur c
JOIN last l ON l.id_persona = c.id_persona AND l.ultima = c.fechahora
JOIN persona p ON p.id_persona = c.id_persona
JOIN personalmedico m ON m.id_personalmedico = c.id_medico
JOIN persona dp ON dp.id_persona = m.id_persona
ORDER BY fechacita DESC, c.id_cita
