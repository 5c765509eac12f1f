WITH p AS (SELECT *, coalesce(nullif(ltrim(regexp_replace(ci, '[^0-9]', '', 'g'), '0'), ''), 'solo ' || id_persona) AS grupo FROM persona),
g AS (SELECT grupo, min(id_persona) AS queda, count(*) AS registros,
             arg_min(apellidomaterno, id_persona) FILTER (WHERE apellidomaterno IS NOT NULL) AS apellidomaterno,
             arg_min(genero, id_persona) FILTER (WHERE genero IS NOT NULL) AS genero FROM p GROUP BY grupo),
m AS (SELECT p.id_persona, g.queda FROM p JOIN g USING (grupo)),
c AS (SELECT DISTINCT id_cita, arg_max(id_persona, registrado) OVER (PARTITION BY id_cita) AS id_persona FROM
      (SELECT * FROM cita QUALIFY row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) = 1)),
n AS (SELECT m.queda, 'c' AS que FROM c JOIN m USING (id_persona)
      UNION ALL SELECT m.queda, 'h' FROM (SELECT DISTINCT id_hospitalizacion, id_paciente FROM hospitalizacion) h JOIN m ON m.id_persona = h.id_paciente
      UNION ALL SELECT m.queda, 'l' FROM personacontacto JOIN m USING (id_persona)
      UNION ALL SELECT m.queda, 'e' FROM (SELECT DISTINCT id_resultadoexamen, id_persona FROM resultadoexamen) e JOIN m USING (id_persona))
SELECT g.queda AS id_persona, any_value(g.apellidomaterno) AS apellidomaterno, any_value(g.genero) AS genero, any_value(g.registros) AS registros,
       count(*) FILTER (WHERE que = 'c') AS citas, count(*) FILTER (WHERE que = 'h') AS estancias,
       count(*) FILTER (WHERE que = 'l') AS contactos, count(*) FILTER (WHERE que = 'e') AS examenes
FROM g LEFT JOIN n USING (queda) GROUP BY g.queda
