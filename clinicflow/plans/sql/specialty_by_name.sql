SELECT codigo AS id_especialidad, nombre
FROM catalogo WHERE dominio = 'especialidad' AND nombre = 'Neurología'
ORDER BY id_especialidad
