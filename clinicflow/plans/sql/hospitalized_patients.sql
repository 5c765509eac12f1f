SELECT s.id_paciente, p.nombre, p.apellidopaterno, count(DISTINCT s.id_hospitalizacion) AS veceshospitalizado
FROM hospitalizacion s JOIN persona p ON p.id_persona = s.id_paciente
GROUP BY s.id_paciente, p.nombre, p.apellidopaterno
HAVING count(DISTINCT s.id_hospitalizacion) >= 1
