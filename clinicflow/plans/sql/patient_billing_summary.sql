WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1), d AS (SELECT DISTINCT * FROM detallecita), r AS (SELECT DISTINCT * FROM receta),
v AS (SELECT id_persona, count(*) AS citas, max(fechahora) AS ultima FROM cur GROUP BY 1),
l AS (SELECT c.id_persona, count(*) AS lineas, sum(d.pago) AS total,
             sum(CAST(round(d.pago * 100) AS HUGEINT)) AS cents
      FROM d JOIN cur c ON c.id_cita = d.id_cita GROUP BY 1),
k AS (SELECT c.id_persona, sum(r.cantidad * m.preciounitario) AS costo
      FROM r JOIN medicamento m ON m.id_medicamento = r.id_medicamento
      JOIN d ON d.id_detallecita = r.id_detallecita JOIN cur c ON c.id_cita = d.id_cita GROUP BY 1)
SELECT p.id_persona, coalesce(v.citas, 0) AS citas, coalesce(l.lineas, 0) AS lineas,
       CAST(coalesce(l.total, 0) AS DECIMAL(20,2)) AS total,
       CASE WHEN l.lineas IS NULL THEN CAST(0 AS DECIMAL(14,6))
            ELSE CAST(CAST((2 * l.cents * 10000 + l.lineas) // (2 * l.lineas) AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6))
       END AS promedio,
       v.ultima AS ultima_cita, CAST(coalesce(k.costo, 0) AS DECIMAL(31,2)) AS costo_recetas
FROM persona p LEFT JOIN v USING (id_persona) LEFT JOIN l USING (id_persona) LEFT JOIN k USING (id_persona)
