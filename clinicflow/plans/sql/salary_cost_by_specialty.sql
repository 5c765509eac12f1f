SELECT k.nombre AS especialidad, count(*) AS contratos, count(DISTINCT c.id_personalmedico) AS medicos,
       CAST(sum(c.salario) AS DECIMAL(20,2)) AS salario_total
FROM contratacion c JOIN personalmedico m ON m.id_personalmedico = c.id_personalmedico
JOIN catalogo k ON k.dominio = 'especialidad' AND k.codigo = m.id_especialidad
WHERE c.fechafin IS NULL OR c.fechafin >= DATE '2026-06-30'
GROUP BY k.nombre
