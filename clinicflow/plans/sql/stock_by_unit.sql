SELECT k.nombre AS unidad, CAST(sum(e.cantidad) AS BIGINT) AS totalstock
FROM existencia e JOIN catalogo k ON k.dominio = 'unidad' AND k.codigo = e.id_unidad
WHERE e.id_medicamento IS NOT NULL
GROUP BY k.nombre
