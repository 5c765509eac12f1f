WITH c AS (
  SELECT * FROM cita QUALIFY row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) = 1
)
SELECT CAST(isodow(fechahora) AS INT) AS dia_semana, CAST(hour(fechahora) AS INT) AS hora, count(*) AS citas,
       count(*) FILTER (WHERE lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) = 'cancelada') AS canceladas,
       canceladas / citas AS proporcion
FROM c WHERE fechahora < TIMESTAMP '2026-06-30' GROUP BY 1, 2
