WITH s AS (SELECT DISTINCT * FROM hospitalizacion),
o AS (SELECT *, lag(id_hospitalizacion) OVER w AS id_anterior, lag(fechaalta) OVER w AS alta_anterior
      FROM s WINDOW w AS (PARTITION BY id_paciente ORDER BY fechaingreso, id_hospitalizacion))
SELECT id_hospitalizacion, id_paciente, id_anterior, CAST(fechaingreso - alta_anterior AS INTEGER) AS dias_desde_alta
FROM o WHERE alta_anterior IS NOT NULL AND fechaingreso - alta_anterior BETWEEN 0 AND 30
