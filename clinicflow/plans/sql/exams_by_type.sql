SELECT c.nombre AS tipoexamen, count(*) AS total
FROM (SELECT DISTINCT * FROM resultadoexamen) r
JOIN catalogo c ON c.dominio = 'tipoexamen' AND c.codigo = r.id_tipoexamen
GROUP BY c.nombre
