WITH e AS (SELECT codigo, nombre FROM catalogo WHERE dominio = 'especialidad')
SELECT codigo AS id_especialidad, nombre FROM e WHERE nombre = 'Neurología'
UNION ALL
SELECT (SELECT max(codigo) FROM e) + 1, 'Neurología'
