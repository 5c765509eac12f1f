WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1),
r AS (SELECT DISTINCT * FROM receta), d AS (SELECT DISTINCT * FROM detallecita)
SELECT date_trunc('month', c.fechahora)::DATE AS mes, e.nombre AS especialidad,
       CAST(sum(r.cantidad * m.preciounitario) AS DECIMAL(31,2)) AS costo, count(*) AS recetas
FROM r JOIN medicamento m ON m.id_medicamento = r.id_medicamento
JOIN d ON d.id_detallecita = r.id_detallecita
JOIN cur c ON c.id_cita = d.id_cita
JOIN personalmedico pm ON pm.id_personalmedico = c.id_medico
JOIN catalogo e ON e.dominio = 'especialidad' AND e.codigo = pm.id_especialidad
GROUP BY 1, 2
