WITH r AS (SELECT DISTINCT * FROM resultadoexamen),
p AS (SELECT id_persona, registrado, id_resultadoexamen, unnest(string_split(lower(resultado), ';')) AS parte,
             generate_subscripts(string_split(lower(resultado), ';'), 1) AS lugar FROM r),
m AS (SELECT id_persona, trim(regexp_replace(split_part(parte, ':', 1), '\s+', ' ', 'g')) AS medida, registrado, id_resultadoexamen, lugar,
             regexp_extract(parte, ':\s*([0-9]+([.,][0-9]+)?)', 1) AS numero,
             regexp_extract(parte, ':\s*[0-9]+([.,][0-9]+)?\s*([^\s,]*)', 2) AS unidad
      FROM p WHERE regexp_matches(parte, '^[^:]*:\s*[0-9]') AND trim(regexp_replace(split_part(parte, ':', 1), '\s+', ' ', 'g')) <> ''),
v AS (SELECT *, CAST(replace(numero, ',', '.') AS DOUBLE) AS valor,
             row_number() OVER (PARTITION BY id_persona, medida, unidad ORDER BY registrado DESC, id_resultadoexamen DESC, lugar DESC) AS puesto FROM m)
SELECT id_persona, medida, unidad, count(*) AS valores, max(valor) FILTER (WHERE puesto = 1) AS ultimo,
       max(valor) FILTER (WHERE puesto = 2) AS anterior
FROM v GROUP BY ALL
