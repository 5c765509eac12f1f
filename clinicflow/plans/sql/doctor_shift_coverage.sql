SELECT t.nombre AS turno, e.nombre AS especialidad, count(*) AS medicos,
       coalesce(bool_or(t.horafin < t.horainicio), false) AS nocturno
FROM personalmedico m
JOIN catalogo t ON t.dominio = 'turno' AND t.codigo = m.id_turno
JOIN catalogo e ON e.dominio = 'especialidad' AND e.codigo = m.id_especialidad
GROUP BY 1, 2
