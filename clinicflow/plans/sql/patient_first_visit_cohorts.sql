WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1),
v AS (SELECT id_persona, fechahora FROM cur WHERE lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN ('realizada', 'completada')),
f AS (SELECT id_persona, min(fechahora) AS primera FROM v GROUP BY 1)
SELECT date_trunc('month', f.primera)::DATE AS mes, count(*) AS pacientes,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM v WHERE v.id_persona = f.id_persona AND v.fechahora > f.primera
                                      AND v.fechahora <= f.primera + INTERVAL 90 DAYS)) AS retornan
FROM f GROUP BY 1
