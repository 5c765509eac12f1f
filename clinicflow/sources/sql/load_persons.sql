WITH gp AS (SELECT *, count(*) AS copias FROM persona GROUP BY ALL),
kp AS (SELECT gp.*,
         (id_persona IS NULL OR nombre IS NULL OR apellidopaterno IS NULL
          OR (genero IS NOT NULL AND genero NOT IN ('Masculino', 'Femenino', 'Otro'))
          OR length(rtrim(nombre)) > 100 OR length(rtrim(apellidopaterno)) > 100
          OR coalesce(length(rtrim(apellidomaterno)) > 100, false) OR coalesce(length(rtrim(ci)) > 50, false)
          OR (ci IS NOT NULL AND EXISTS (SELECT 1 FROM gp q WHERE q.ci = gp.ci AND q.id_persona < gp.id_persona))) AS bad
       FROM gp),
gl AS (SELECT *, count(*) AS copias FROM personacontacto GROUP BY ALL),
kl AS (SELECT copias,
         (id_personacontacto IS NULL OR fechainicio IS NULL
          OR (id_persona IS NOT NULL AND NOT EXISTS (SELECT 1 FROM kp WHERE NOT kp.bad AND kp.id_persona = gl.id_persona))
          OR (id_tipocontacto IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalogo k WHERE k.dominio = 'tipocontacto' AND k.codigo = gl.id_tipocontacto))
          OR coalesce(length(rtrim(numero)) > 255, false)
          OR coalesce(fechafin < fechainicio, false)) AS bad
       FROM gl)
SELECT 'persona' AS tabla, CAST(sum(copias) AS BIGINT) AS leidas, CAST(sum(copias - 1) AS BIGINT) AS repetidas,
       count(*) FILTER (WHERE NOT bad) AS aceptadas, count(*) FILTER (WHERE bad) AS rechazadas FROM kp
UNION ALL
SELECT 'personacontacto', CAST(sum(copias) AS BIGINT), CAST(sum(copias - 1) AS BIGINT),
       count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM kl
