WITH
gk AS (SELECT *, count(*) AS copias FROM catalogo GROUP BY ALL),
kk AS (SELECT gk.*,
         (id_catalogo IS NULL OR dominio IS NULL OR codigo IS NULL OR nombre IS NULL
          OR (dominio = 'turno' AND (horainicio IS NULL OR horafin IS NULL))
          OR coalesce(length(rtrim(nombre)) > CASE dominio WHEN 'especialidad' THEN 50 WHEN 'metodopago' THEN 50
                 WHEN 'turno' THEN 50 WHEN 'tipoexamen' THEN 100 WHEN 'unidad' THEN 100 WHEN 'tipocontacto' THEN 255 END, false)
          OR EXISTS (SELECT 1 FROM gk q WHERE q.dominio = gk.dominio AND q.codigo = gk.codigo AND q.id_catalogo < gk.id_catalogo)) AS bad
       FROM gk),
cat AS (SELECT * FROM kk WHERE NOT bad),
gm AS (SELECT *, count(*) AS copias FROM medicamento GROUP BY ALL),
km AS (SELECT gm.*,
         (id_medicamento IS NULL OR atc IS NULL OR nombre IS NULL OR descripcion IS NULL OR preciounitario IS NULL
          OR length(rtrim(nombre)) > 100 OR length(rtrim(atc)) > 150
          OR EXISTS (SELECT 1 FROM gm q WHERE q.atc = gm.atc AND q.id_medicamento < gm.id_medicamento)) AS bad
       FROM gm),
gh AS (SELECT *, count(*) AS copias FROM habitacion GROUP BY ALL),
kh AS (SELECT gh.*, (id_habitacion IS NULL OR numero IS NULL OR disponible IS NULL OR length(rtrim(numero)) > 10) AS bad FROM gh),
ge AS (SELECT *, count(*) AS copias FROM existencia GROUP BY ALL),
ke AS (SELECT ge.*,
         (id_existencia IS NULL OR id_unidad IS NULL OR cantidad IS NULL
          OR NOT EXISTS (SELECT 1 FROM cat WHERE cat.dominio = 'unidad' AND cat.codigo = ge.id_unidad)
          OR (id_medicamento IS NOT NULL AND NOT EXISTS (SELECT 1 FROM km WHERE NOT km.bad AND km.id_medicamento = ge.id_medicamento))) AS bad
       FROM ge),
gp AS (SELECT *, count(*) AS copias FROM persona GROUP BY ALL),
kp AS (SELECT gp.*,
         (id_persona IS NULL OR nombre IS NULL OR apellidopaterno IS NULL
          OR (genero IS NOT NULL AND genero NOT IN ('Masculino', 'Femenino', 'Otro'))
          OR length(rtrim(nombre)) > 100 OR length(rtrim(apellidopaterno)) > 100
          OR coalesce(length(rtrim(apellidomaterno)) > 100, false) OR coalesce(length(rtrim(ci)) > 50, false)
          OR (ci IS NOT NULL AND EXISTS (SELECT 1 FROM gp q WHERE q.ci = gp.ci AND q.id_persona < gp.id_persona))) AS bad
       FROM gp),
per AS (SELECT id_persona FROM kp WHERE NOT bad),
gl AS (SELECT *, count(*) AS copias FROM personacontacto GROUP BY ALL),
kl AS (SELECT gl.*,
         (id_personacontacto IS NULL OR fechainicio IS NULL
          OR (id_persona IS NOT NULL AND NOT EXISTS (SELECT 1 FROM per WHERE per.id_persona = gl.id_persona))
          OR (id_tipocontacto IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cat WHERE cat.dominio = 'tipocontacto' AND cat.codigo = gl.id_tipocontacto))
          OR coalesce(length(rtrim(numero)) > 255, false)
          OR coalesce(fechafin < fechainicio, false)) AS bad
       FROM gl),
gs AS (SELECT *, count(*) AS copias FROM personalmedico GROUP BY ALL),
ks AS (SELECT gs.*,
         (id_personalmedico IS NULL OR id_persona IS NULL OR id_especialidad IS NULL OR id_turno IS NULL
          OR NOT EXISTS (SELECT 1 FROM per WHERE per.id_persona = gs.id_persona)
          OR NOT EXISTS (SELECT 1 FROM cat WHERE cat.dominio = 'especialidad' AND cat.codigo = gs.id_especialidad)
          OR NOT EXISTS (SELECT 1 FROM cat WHERE cat.dominio = 'turno' AND cat.codigo = gs.id_turno)) AS bad
       FROM gs),
med AS (SELECT id_personalmedico FROM ks WHERE NOT bad),
gt AS (SELECT *, count(*) AS copias FROM contratacion GROUP BY ALL),
kt AS (SELECT gt.*,
         (id_contratacion IS NULL OR id_personalmedico IS NULL OR fechainicio IS NULL OR salario IS NULL
          OR NOT EXISTS (SELECT 1 FROM med WHERE med.id_personalmedico = gt.id_personalmedico)
          OR coalesce(fechafin < fechainicio, false)) AS bad
       FROM gt),
gc AS (SELECT *, count(*) AS copias FROM cita GROUP BY ALL),
kc AS (SELECT gc.*,
         (id_cita IS NOT NULL AND registrado < (SELECT max(q.registrado) FROM gc q WHERE q.id_cita = gc.id_cita)) AS old,
         (id_cita IS NULL OR id_persona IS NULL OR id_medico IS NULL OR estado IS NULL OR fechahora IS NULL OR registrado IS NULL
          OR NOT EXISTS (SELECT 1 FROM per WHERE per.id_persona = gc.id_persona)
          OR NOT EXISTS (SELECT 1 FROM med WHERE med.id_personalmedico = gc.id_medico)) AS bad
       FROM gc),
okc AS (SELECT id_cita FROM kc WHERE NOT coalesce(old, false) AND NOT bad),
gd AS (SELECT *, count(*) AS copias FROM detallecita GROUP BY ALL),
kd AS (SELECT gd.*,
         (id_detallecita IS NULL OR id_cita IS NULL OR motivo IS NULL OR id_metodopago IS NULL OR pago IS NULL
          OR NOT EXISTS (SELECT 1 FROM okc WHERE okc.id_cita = gd.id_cita)
          OR NOT EXISTS (SELECT 1 FROM cat WHERE cat.dominio = 'metodopago' AND cat.codigo = gd.id_metodopago)) AS bad
       FROM gd),
gr AS (SELECT *, count(*) AS copias FROM receta GROUP BY ALL),
kr AS (SELECT gr.*,
         (id_receta IS NULL OR id_detallecita IS NULL OR id_medicamento IS NULL OR cantidad IS NULL OR dosis IS NULL
          OR NOT EXISTS (SELECT 1 FROM kd WHERE NOT kd.bad AND kd.id_detallecita = gr.id_detallecita)
          OR NOT EXISTS (SELECT 1 FROM km WHERE NOT km.bad AND km.id_medicamento = gr.id_medicamento)
          OR length(rtrim(dosis)) > 255) AS bad
       FROM gr),
gy AS (SELECT *, count(*) AS copias FROM hospitalizacion GROUP BY ALL),
ky AS (SELECT gy.*,
         (id_hospitalizacion IS NULL OR id_paciente IS NULL OR id_habitacion IS NULL OR id_medico IS NULL
          OR fechaingreso IS NULL OR registrado IS NULL
          OR NOT EXISTS (SELECT 1 FROM per WHERE per.id_persona = gy.id_paciente)
          OR NOT EXISTS (SELECT 1 FROM kh WHERE NOT kh.bad AND kh.id_habitacion = gy.id_habitacion)
          OR NOT EXISTS (SELECT 1 FROM med WHERE med.id_personalmedico = gy.id_medico)
          OR coalesce(fechaalta < fechaingreso, false)) AS bad
       FROM gy),
kx AS (SELECT *, (id_resultadoexamen IS NULL OR id_persona IS NULL OR id_tipoexamen IS NULL OR resultado IS NULL OR registrado IS NULL
                  OR NOT EXISTS (SELECT 1 FROM per WHERE per.id_persona = x.id_persona)
                  OR NOT EXISTS (SELECT 1 FROM kk WHERE NOT kk.bad AND kk.dominio = 'tipoexamen' AND kk.codigo = x.id_tipoexamen)) AS bad
       FROM (SELECT *, count(*) AS copias FROM resultadoexamen GROUP BY ALL) x),
ko AS (SELECT *, (id_ordenalta IS NULL OR id_hospitalizacion IS NULL OR fechaalta IS NULL OR registrado IS NULL
                  OR NOT EXISTS (SELECT 1 FROM ky WHERE NOT ky.bad AND ky.id_hospitalizacion = x.id_hospitalizacion)) AS bad
       FROM (SELECT *, count(*) AS copias FROM ordenalta GROUP BY ALL) x),
kv AS (SELECT *, (id_movimientoalmacen IS NULL OR id_unidad IS NULL OR id_medicamento IS NULL OR fecha IS NULL OR cantidad IS NULL
                  OR NOT EXISTS (SELECT 1 FROM kk WHERE NOT kk.bad AND kk.dominio = 'unidad' AND kk.codigo = x.id_unidad)
                  OR NOT EXISTS (SELECT 1 FROM km WHERE NOT km.bad AND km.id_medicamento = x.id_medicamento)
                  OR (id_receta IS NOT NULL AND NOT EXISTS (SELECT 1 FROM kr WHERE NOT kr.bad AND kr.id_receta = x.id_receta))) AS bad
       FROM (SELECT *, count(*) AS copias FROM movimientoalmacen GROUP BY ALL) x)
SELECT 'catalogo' AS tabla, CAST(sum(copias) AS BIGINT) AS leidas, CAST(sum(copias - 1) AS BIGINT) AS repetidas,
       count(*) FILTER (WHERE NOT bad) AS aceptadas, count(*) FILTER (WHERE bad) AS rechazadas FROM kk
UNION ALL SELECT 'medicamento', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM km
UNION ALL SELECT 'habitacion', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kh
UNION ALL SELECT 'existencia', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM ke
UNION ALL SELECT 'persona', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kp
UNION ALL SELECT 'personacontacto', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kl
UNION ALL SELECT 'personalmedico', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM ks
UNION ALL SELECT 'contratacion', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kt
UNION ALL SELECT 'cita', CAST(sum(copias) AS BIGINT),
       CAST(sum(CASE WHEN coalesce(old, false) THEN copias ELSE copias - 1 END) AS BIGINT),
       count(*) FILTER (WHERE NOT coalesce(old, false) AND NOT bad), count(*) FILTER (WHERE NOT coalesce(old, false) AND bad) FROM kc
UNION ALL SELECT 'detallecita', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kd
UNION ALL SELECT 'receta', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kr
UNION ALL SELECT 'hospitalizacion', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM ky
UNION ALL SELECT 'resultadoexamen', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kx
UNION ALL SELECT 'ordenalta', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM ko
UNION ALL SELECT 'movimientoalmacen', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kv
