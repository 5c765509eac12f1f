WITH m AS (SELECT DISTINCT * FROM movimientoalmacen),
d AS (
  SELECT id_unidad, id_medicamento, fecha,
         coalesce(sum(cantidad) FILTER (WHERE id_receta IS NULL), 0) AS entradas,
         coalesce(sum(cantidad) FILTER (WHERE id_receta IS NOT NULL), 0) AS salidas
  FROM m GROUP BY ALL
),
e AS (SELECT id_unidad, id_medicamento, sum(cantidad) AS n FROM (SELECT DISTINCT * FROM existencia) GROUP BY ALL)
SELECT d.id_unidad, d.id_medicamento, d.fecha, CAST(d.entradas AS BIGINT) AS entradas, CAST(d.salidas AS BIGINT) AS salidas,
       CAST(coalesce(e.n, 0) + (SELECT sum(x.entradas - x.salidas) FROM d x WHERE x.id_unidad = d.id_unidad
            AND x.id_medicamento = d.id_medicamento AND x.fecha <= d.fecha) AS BIGINT) AS saldo
FROM d LEFT JOIN e USING (id_unidad, id_medicamento)
