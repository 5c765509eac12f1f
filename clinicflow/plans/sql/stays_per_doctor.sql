WITH s AS (SELECT DISTINCT * FROM hospitalizacion)
SELECT m.id_personalmedico, p.nombre, count(s.id_hospitalizacion) AS total
FROM personalmedico m JOIN persona p ON p.id_persona = m.id_persona
LEFT JOIN s ON s.id_medico = m.id_personalmedico
GROUP BY m.id_personalmedico, p.nombre
