SELECT k.codigo AS id_unidad,
       CAST(coalesce((SELECT sum(e.cantidad) FROM existencia e
                      WHERE e.id_unidad = k.codigo AND e.id_medicamento IS NOT NULL), 0) AS BIGINT) AS total
FROM catalogo k WHERE k.dominio = 'unidad'
