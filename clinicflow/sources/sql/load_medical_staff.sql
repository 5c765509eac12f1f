WITH gm AS (SELECT *, count(*) AS copias FROM personalmedico GROUP BY ALL),
km AS (SELECT gm.*,
         (id_personalmedico IS NULL OR id_persona IS NULL OR id_especialidad IS NULL OR id_turno IS NULL
          OR NOT EXISTS (SELECT 1 FROM persona p WHERE p.id_persona = gm.id_persona)
          OR NOT EXISTS (SELECT 1 FROM catalogo k WHERE k.dominio = 'especialidad' AND k.codigo = gm.id_especialidad)
          OR NOT EXISTS (SELECT 1 FROM catalogo k WHERE k.dominio = 'turno' AND k.codigo = gm.id_turno)) AS bad
       FROM gm),
gc AS (SELECT *, count(*) AS copias FROM contratacion GROUP BY ALL),
kc AS (SELECT copias,
         (id_contratacion IS NULL OR id_personalmedico IS NULL OR fechainicio IS NULL OR salario IS NULL
          OR NOT EXISTS (SELECT 1 FROM km WHERE NOT km.bad AND km.id_personalmedico = gc.id_personalmedico)
          OR coalesce(fechafin < fechainicio, false)) AS bad
       FROM gc)
SELECT 'personalmedico' AS tabla, CAST(sum(copias) AS BIGINT) AS leidas, CAST(sum(copias - 1) AS BIGINT) AS repetidas,
       count(*) FILTER (WHERE NOT bad) AS aceptadas, count(*) FILTER (WHERE bad) AS rechazadas FROM km
UNION ALL
SELECT 'contratacion', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT),
       count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kc
