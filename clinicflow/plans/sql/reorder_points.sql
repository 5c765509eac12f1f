WITH m AS (SELECT id_unidad, id_medicamento, fecha, sum(CASE WHEN id_receta IS NULL THEN cantidad ELSE -cantidad END) AS cambio,
                  coalesce(sum(cantidad) FILTER (WHERE id_receta IS NOT NULL), 0) AS salidas
           FROM (SELECT DISTINCT * FROM movimientoalmacen) GROUP BY ALL),
x AS (SELECT DISTINCT id_unidad, id_medicamento, fecha + CAST(unnest([-1, 0]) AS INTEGER) AS dia FROM m),
e AS (SELECT id_unidad, id_medicamento, sum(cantidad) AS inicial FROM existencia GROUP BY ALL),
y AS (SELECT x.id_unidad, x.id_medicamento, x.dia, coalesce(any_value(e.inicial), 0) + coalesce(sum(m.cambio), 0) AS saldo,
             coalesce(sum(m.salidas) FILTER (WHERE m.fecha > x.dia - 7), 0) AS semana
      FROM x LEFT JOIN e ON e.id_unidad = x.id_unidad AND e.id_medicamento = x.id_medicamento
             LEFT JOIN m ON m.id_unidad = x.id_unidad AND m.id_medicamento = x.id_medicamento AND m.fecha <= x.dia
      GROUP BY x.id_unidad, x.id_medicamento, x.dia)
SELECT h.id_unidad, h.id_medicamento, h.dia AS fecha, CAST(h.saldo AS BIGINT) AS saldo, CAST(h.semana AS BIGINT) AS semana
FROM y h JOIN y a ON a.id_unidad = h.id_unidad AND a.id_medicamento = h.id_medicamento AND a.dia = h.dia - 1
WHERE h.saldo < h.semana AND a.saldo >= a.semana
