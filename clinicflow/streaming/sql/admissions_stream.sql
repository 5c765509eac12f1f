WITH s AS (SELECT DISTINCT * FROM hospitalizacion),
r AS (SELECT s.*, coalesce(h.disponible, false) AS libre,
             id_paciente IN (SELECT id_persona FROM persona) AND id_medico IN (SELECT id_personalmedico FROM personalmedico)
               AND coalesce(fechaalta >= fechaingreso, true) AS valida
      FROM s LEFT JOIN habitacion h USING (id_habitacion)),
w AS (SELECT id_habitacion, min((registrado, id_hospitalizacion)) AS primera FROM r WHERE libre AND valida GROUP BY id_habitacion)
SELECT id_hospitalizacion, id_habitacion,
       CASE WHEN NOT libre OR (registrado, id_hospitalizacion) > primera THEN 'room_unavailable'
            WHEN valida THEN 'admitted' ELSE 'constraint_violation' END AS outcome
FROM r LEFT JOIN w USING (id_habitacion)
