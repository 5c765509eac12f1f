WITH gk AS (SELECT *, count(*) AS copias FROM catalogo GROUP BY ALL),
kk AS (SELECT gk.*,
         (id_catalogo IS NULL OR dominio IS NULL OR codigo IS NULL OR nombre IS NULL
          OR (dominio = 'turno' AND (horainicio IS NULL OR horafin IS NULL))
          OR coalesce(length(rtrim(nombre)) > CASE dominio WHEN 'especialidad' THEN 50 WHEN 'metodopago' THEN 50
                 WHEN 'turno' THEN 50 WHEN 'tipoexamen' THEN 100 WHEN 'unidad' THEN 100 WHEN 'tipocontacto' THEN 255 END, false)
          OR EXISTS (SELECT 1 FROM gk q WHERE q.dominio = gk.dominio AND q.codigo = gk.codigo AND q.id_catalogo < gk.id_catalogo)) AS bad
       FROM gk),
gm AS (SELECT *, count(*) AS copias FROM medicamento GROUP BY ALL),
km AS (SELECT gm.*,
         (id_medicamento IS NULL OR atc IS NULL OR nombre IS NULL OR descripcion IS NULL OR preciounitario IS NULL
          OR length(rtrim(nombre)) > 100 OR length(rtrim(atc)) > 150
          OR EXISTS (SELECT 1 FROM gm q WHERE q.atc = gm.atc AND q.id_medicamento < gm.id_medicamento)) AS bad
       FROM gm),
gh AS (SELECT *, count(*) AS copias FROM habitacion GROUP BY ALL),
kh AS (SELECT copias, (id_habitacion IS NULL OR numero IS NULL OR disponible IS NULL OR length(rtrim(numero)) > 10) AS bad FROM gh),
ge AS (SELECT *, count(*) AS copias FROM existencia GROUP BY ALL),
ke AS (SELECT copias,
         (id_existencia IS NULL OR id_unidad IS NULL OR cantidad IS NULL
          OR NOT EXISTS (SELECT 1 FROM kk WHERE NOT kk.bad AND kk.dominio = 'unidad' AND kk.codigo = ge.id_unidad)
          OR (id_medicamento IS NOT NULL AND NOT EXISTS (SELECT 1 FROM km WHERE NOT km.bad AND km.id_medicamento = ge.id_medicamento))) AS bad
       FROM ge)
SELECT 'catalogo' AS tabla, CAST(sum(copias) AS BIGINT) AS leidas, CAST(sum(copias - 1) AS BIGINT) AS repetidas,
       count(*) FILTER (WHERE NOT bad) AS aceptadas, count(*) FILTER (WHERE bad) AS rechazadas FROM kk
UNION ALL SELECT 'medicamento', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM km
UNION ALL SELECT 'habitacion', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kh
UNION ALL SELECT 'existencia', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM ke
