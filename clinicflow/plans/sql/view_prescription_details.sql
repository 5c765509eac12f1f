WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1), r AS (SELECT DISTINCT * FROM receta), d AS (SELECT DISTINCT * FROM detallecita)
SELECT r.id_receta, m.nombre AS medicamento, r.cantidad, r.dosis, p.nombre AS paciente
FROM r
JOIN medicamento m ON m.id_medicamento = r.id_medicamento
JOIN d ON d.id_detallecita = r.id_detallecita
JOIN cur c ON c.id_cita = d.id_cita
JOIN persona p ON p.id_persona = c.id_persona
