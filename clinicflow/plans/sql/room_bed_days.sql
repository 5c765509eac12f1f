WITH s AS (SELECT DISTINCT * FROM hospitalizacion WHERE fechaalta IS NULL OR fechaalta >= fechaingreso),
u AS (SELECT id_habitacion,
             greatest(least(coalesce(fechaalta, DATE '2026-07-01'), DATE '2026-07-01') - greatest(fechaingreso, DATE '2023-01-01'), 0) AS d
      FROM s)
SELECT h.id_habitacion, CAST(coalesce(sum(u.d), 0) AS BIGINT) AS dias_cama,
       CAST(coalesce(sum(u.d), 0) AS DOUBLE) / (DATE '2026-06-30' - DATE '2023-01-01' + 1) AS ocupacion
FROM habitacion h LEFT JOIN u ON u.id_habitacion = h.id_habitacion
GROUP BY h.id_habitacion
