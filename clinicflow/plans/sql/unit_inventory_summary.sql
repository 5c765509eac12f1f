SELECT k.codigo AS id_unidad, k.nombre AS unidad,
  (SELECT count(*) FROM existencia e WHERE e.id_unidad = k.codigo AND e.id_medicamento IS NOT NULL) AS filas_medicamento,
  (SELECT count(DISTINCT e.id_medicamento) FROM existencia e WHERE e.id_unidad = k.codigo) AS medicamentos,
  CAST((SELECT coalesce(sum(e.cantidad), 0) FROM existencia e WHERE e.id_unidad = k.codigo AND e.id_medicamento IS NOT NULL) AS BIGINT) AS stock,
  (SELECT count(DISTINCT e.id_equipamiento) FROM existencia e WHERE e.id_unidad = k.codigo) AS equipos,
  CAST((SELECT coalesce(sum(e.cantidad), 0) FROM existencia e WHERE e.id_unidad = k.codigo AND e.id_equipamiento IS NOT NULL) AS BIGINT) AS piezas
FROM catalogo k WHERE k.dominio = 'unidad'
