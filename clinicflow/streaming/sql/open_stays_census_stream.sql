SELECT id_habitacion, count(DISTINCT id_hospitalizacion) AS estancias_abiertas
FROM hospitalizacion WHERE fechaalta IS NULL GROUP BY id_habitacion
