WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1)
SELECT m.id_personalmedico, count(c.id_cita) AS total
FROM personalmedico m LEFT JOIN cur c ON c.id_medico = m.id_personalmedico AND c.estado = 'Completada'
GROUP BY m.id_personalmedico
