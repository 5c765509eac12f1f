SELECT e.id_existencia, k.nombre AS unidad, e.equipo AS equipamiento, e.cantidad
FROM existencia e JOIN catalogo k ON k.dominio = 'unidad' AND k.codigo = e.id_unidad
WHERE e.id_equipamiento IS NOT NULL
