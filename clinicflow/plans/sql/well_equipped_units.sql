SELECT k.nombre AS unidad, count(DISTINCT e.id_equipamiento) AS totalequipos
FROM existencia e JOIN catalogo k ON k.dominio = 'unidad' AND k.codigo = e.id_unidad
WHERE e.id_equipamiento IS NOT NULL
GROUP BY k.nombre
HAVING count(DISTINCT e.id_equipamiento) > 5
