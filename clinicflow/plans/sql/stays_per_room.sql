SELECT r.id_habitacion,
       (SELECT count(DISTINCT s.id_hospitalizacion) FROM hospitalizacion s
        WHERE s.id_habitacion = r.id_habitacion) AS cantidadpacientes
FROM habitacion r
ORDER BY cantidadpacientes DESC, r.id_habitacion
