WITH g AS (SELECT *, count(*) AS copias FROM hospitalizacion GROUP BY ALL),
k AS (SELECT copias,
        (id_hospitalizacion IS NULL OR id_paciente IS NULL OR id_habitacion IS NULL OR id_medico IS NULL
         OR fechaingreso IS NULL OR registrado IS NULL
         OR NOT EXISTS (SELECT 1 FROM persona p WHERE p.id_persona = g.id_paciente)
         OR NOT EXISTS (SELECT 1 FROM habitacion h WHERE h.id_habitacion = g.id_habitacion)
         OR NOT EXISTS (SELECT 1 FROM personalmedico m WHERE m.id_personalmedico = g.id_medico)
         OR coalesce(fechaalta < fechaingreso, false)) AS bad
      FROM g)
SELECT 'hospitalizacion' AS tabla, CAST(sum(copias) AS BIGINT) AS leidas, CAST(sum(copias - 1) AS BIGINT) AS repetidas,
       count(*) FILTER (WHERE NOT bad) AS aceptadas, count(*) FILTER (WHERE bad) AS rechazadas
FROM k
