WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1),
last AS (SELECT id_persona, max(fechahora) AS ultima FROM cur GROUP BY id_persona),
g AS (SELECT c.id_persona, c.id_medico, l.ultima AS fechaultimacita, count(*) AS totalcitas
      FROM cur c JOIN last l ON l.id_persona = c.id_persona AND l.ultima = c.fechahora
      GROUP BY 1, 2, 3)
SELECT g.id_persona, g.id_medico, p.nombre || ' ' || p.apellidopaterno AS paciente,
       g.fechaultimacita, dp.nombre || ' ' || dp.apellidopaterno AS medico, g.totalcitas
FROM g
JOIN persona p ON p.id_persona = g.id_persona
JOIN personalmedico m ON m.id_personalmedico = g.id_medico
JOIN persona dp ON dp.id_persona = m.id_persona
ORDER BY g.fechaultimacita DESC, g.id_persona, g.id_medico
LIMIT 10
