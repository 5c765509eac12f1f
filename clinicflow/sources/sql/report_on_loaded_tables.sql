WITH p AS (SELECT id_persona FROM persona a
  WHERE (genero IS NULL OR genero IN ('Masculino', 'Femenino', 'Otro'))
    AND NOT EXISTS (SELECT 1 FROM persona b WHERE b.ci = a.ci AND b.id_persona < a.id_persona)
    AND length(rtrim(nombre)) <= 100 AND length(rtrim(apellidopaterno)) <= 100
    AND coalesce(length(rtrim(apellidomaterno)), 0) <= 100 AND coalesce(length(rtrim(ci)), 0) <= 50),
m AS (SELECT d.id_personalmedico AS id_medico, e.nombre AS especialidad FROM personalmedico d
      JOIN p USING (id_persona) JOIN catalogo e ON e.dominio = 'especialidad' AND e.codigo = d.id_especialidad
      WHERE d.id_turno IN (SELECT codigo FROM catalogo WHERE dominio = 'turno')),
v AS (SELECT * FROM cita QUALIFY row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) = 1),
c AS (SELECT v.*, m.especialidad FROM v JOIN p USING (id_persona) JOIN m USING (id_medico)),
l AS (SELECT id_cita, sum(pago) AS pago FROM (SELECT DISTINCT * FROM detallecita)
      WHERE id_metodopago IN (SELECT codigo FROM catalogo WHERE dominio = 'metodopago') GROUP BY id_cita)
SELECT CAST(date_trunc('month', fechahora) AS DATE) AS mes, especialidad, count(*) AS citas, count(DISTINCT id_persona) AS pacientes,
       CAST(coalesce(sum(pago), 0) AS DECIMAL(20, 2)) AS ingresos
FROM c LEFT JOIN l USING (id_cita) GROUP BY ALL
