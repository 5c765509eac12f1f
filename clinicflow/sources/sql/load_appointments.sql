WITH gc AS (SELECT *, count(*) AS copias FROM cita GROUP BY ALL),
kc AS (SELECT gc.*,
         (id_cita IS NOT NULL AND registrado < (SELECT max(q.registrado) FROM gc q WHERE q.id_cita = gc.id_cita)) AS old,
         (id_cita IS NULL OR id_persona IS NULL OR id_medico IS NULL OR estado IS NULL OR fechahora IS NULL OR registrado IS NULL
          OR NOT EXISTS (SELECT 1 FROM persona p WHERE p.id_persona = gc.id_persona)
          OR NOT EXISTS (SELECT 1 FROM personalmedico m WHERE m.id_personalmedico = gc.id_medico)) AS bad
       FROM gc),
okc AS (SELECT id_cita FROM kc WHERE NOT coalesce(old, false) AND NOT bad),
gd AS (SELECT *, count(*) AS copias FROM detallecita GROUP BY ALL),
kd AS (SELECT gd.*,
         (id_detallecita IS NULL OR id_cita IS NULL OR motivo IS NULL OR id_metodopago IS NULL OR pago IS NULL
          OR NOT EXISTS (SELECT 1 FROM okc WHERE okc.id_cita = gd.id_cita)
          OR NOT EXISTS (SELECT 1 FROM catalogo k WHERE k.dominio = 'metodopago' AND k.codigo = gd.id_metodopago)) AS bad
       FROM gd),
gr AS (SELECT *, count(*) AS copias FROM receta GROUP BY ALL),
kr AS (SELECT copias,
         (id_receta IS NULL OR id_detallecita IS NULL OR id_medicamento IS NULL OR cantidad IS NULL OR dosis IS NULL
          OR NOT EXISTS (SELECT 1 FROM kd WHERE NOT kd.bad AND kd.id_detallecita = gr.id_detallecita)
          OR NOT EXISTS (SELECT 1 FROM medicamento m WHERE m.id_medicamento = gr.id_medicamento)
          OR length(rtrim(dosis)) > 255) AS bad
       FROM gr)
SELECT 'cita' AS tabla, CAST(sum(copias) AS BIGINT) AS leidas,
       CAST(sum(CASE WHEN coalesce(old, false) THEN copias ELSE copias - 1 END) AS BIGINT) AS repetidas,
       count(*) FILTER (WHERE NOT coalesce(old, false) AND NOT bad) AS aceptadas,
       count(*) FILTER (WHERE NOT coalesce(old, false) AND bad) AS rechazadas FROM kc
UNION ALL
SELECT 'detallecita', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT),
       count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kd
UNION ALL
SELECT 'receta', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT),
       count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kr
