WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1)
SELECT id_medico, count(*) AS citas,
       count(*) FILTER (WHERE lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) = 'cancelada') AS canceladas,
       CAST(count(*) FILTER (WHERE lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) = 'cancelada') AS DOUBLE) / count(*) AS tasa
FROM cur WHERE fechahora < TIMESTAMP '2026-06-30 00:00:00'
GROUP BY id_medico
