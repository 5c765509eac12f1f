SELECT p.id_persona,
       EXISTS (SELECT 1 FROM hospitalizacion s WHERE s.id_paciente = p.id_persona AND s.fechaalta IS NULL) AS hospitalizado
FROM persona p
