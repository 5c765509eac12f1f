WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1), d AS (SELECT DISTINCT * FROM detallecita), r AS (SELECT DISTINCT * FROM receta)
SELECT c.id_cita, count(r.id_receta) AS recetas
FROM cur c LEFT JOIN d ON d.id_cita = c.id_cita LEFT JOIN r ON r.id_detallecita = d.id_detallecita
GROUP BY c.id_cita
