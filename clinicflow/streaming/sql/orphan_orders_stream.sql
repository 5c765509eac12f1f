SELECT DISTINCT id_ordenalta, id_hospitalizacion,
       CASE WHEN EXISTS (SELECT 1 FROM hospitalizacion h WHERE h.id_hospitalizacion = o.id_hospitalizacion
                           AND h.registrado <= o.registrado + INTERVAL 7 DAY)
            THEN 'con_estancia' ELSE 'sin_estancia' END AS resultado
FROM ordenalta o
