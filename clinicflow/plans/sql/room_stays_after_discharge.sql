WITH s AS (SELECT DISTINCT id_hospitalizacion, id_habitacion, fechaingreso, fechaalta FROM hospitalizacion),
o AS (SELECT s.id_hospitalizacion, arg_min(o.fechaalta, (o.registrado, o.id_ordenalta)) AS alta
      FROM ordenalta o JOIN s USING (id_hospitalizacion) WHERE s.fechaalta IS NULL AND o.fechaalta >= s.fechaingreso GROUP BY ALL),
f AS (SELECT s.id_habitacion, s.fechaingreso, coalesce(s.fechaalta, o.alta) AS alta FROM s LEFT JOIN o USING (id_hospitalizacion)),
d AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2026-07-10', INTERVAL 1 DAY)) AS DATE) AS dia)
SELECT f.id_habitacion, d.dia, count(*) AS internados, count(*) FILTER (WHERE f.alta IS NULL) AS sin_alta
FROM f JOIN d ON d.dia >= f.fechaingreso AND (f.alta IS NULL OR d.dia < f.alta)
WHERE f.id_habitacion IN (SELECT id_habitacion FROM habitacion) GROUP BY ALL
