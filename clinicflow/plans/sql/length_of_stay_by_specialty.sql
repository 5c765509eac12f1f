WITH s AS (SELECT DISTINCT * FROM hospitalizacion WHERE fechaalta IS NOT NULL AND fechaalta >= fechaingreso)
SELECT k.nombre AS especialidad, count(*) AS estancias,
       avg(CAST(s.fechaalta - s.fechaingreso AS DOUBLE)) AS promedio_dias,
       CAST(max(s.fechaalta - s.fechaingreso) AS INTEGER) AS max_dias
FROM s JOIN personalmedico m ON m.id_personalmedico = s.id_medico
JOIN catalogo k ON k.dominio = 'especialidad' AND k.codigo = m.id_especialidad
GROUP BY k.nombre
