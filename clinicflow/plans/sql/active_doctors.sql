SELECT c.id_contratacion, p.nombre, p.apellidopaterno, e.nombre AS especialidad, c.salario
FROM contratacion c
JOIN personalmedico m ON m.id_personalmedico = c.id_personalmedico
JOIN persona p ON p.id_persona = m.id_persona
JOIN catalogo e ON e.dominio = 'especialidad' AND e.codigo = m.id_especialidad
WHERE c.fechafin IS NULL OR c.fechafin >= DATE '2026-06-30'
