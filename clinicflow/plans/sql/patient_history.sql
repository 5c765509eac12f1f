WITH v AS (SELECT * FROM cita QUALIFY row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) = 1),
l AS (SELECT DISTINCT d.id_detallecita, d.motivo, v.id_persona, v.fechahora FROM detallecita d JOIN v USING (id_cita)),
s AS (SELECT DISTINCT * FROM hospitalizacion),
e AS (
  SELECT id_persona, fechahora AS momento, 1 AS rango, 'cita' AS evento, id_cita AS id_origen, estado AS detalle FROM v
  UNION ALL SELECT id_persona, fechahora, 2, 'motivo', id_detallecita, motivo FROM l
  UNION ALL SELECT l.id_persona, l.fechahora, 3, 'receta', r.id_receta, m.nombre
    FROM (SELECT DISTINCT * FROM receta) r JOIN l USING (id_detallecita) LEFT JOIN medicamento m USING (id_medicamento)
  UNION ALL SELECT id_paciente, CAST(fechaingreso AS TIMESTAMP), 4, 'ingreso', id_hospitalizacion, NULL FROM s
  UNION ALL SELECT id_paciente, CAST(fechaalta AS TIMESTAMP), 5, 'alta', id_hospitalizacion, NULL FROM s WHERE fechaalta IS NOT NULL
  UNION ALL SELECT id_persona, registrado, 6, 'examen', id_resultadoexamen, resultado FROM (SELECT DISTINCT * FROM resultadoexamen))
SELECT id_persona, row_number() OVER (PARTITION BY id_persona ORDER BY momento, rango, id_origen) AS orden,
       momento, evento, id_origen, detalle
FROM e WHERE id_persona IN (SELECT id_persona FROM persona)
