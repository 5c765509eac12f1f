WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1), s AS (SELECT DISTINCT * FROM hospitalizacion)
SELECT m.id_personalmedico,
  (SELECT count(*) FROM cur c WHERE c.id_medico = m.id_personalmedico) AS citas,
  (SELECT count(*) FROM cur c WHERE c.id_medico = m.id_personalmedico AND c.estado = 'Realizada') AS realizadas,
  (SELECT count(*) FROM cur c WHERE c.id_medico = m.id_personalmedico AND c.estado = 'Cancelada') AS canceladas,
  (SELECT count(DISTINCT c.id_persona) FROM cur c WHERE c.id_medico = m.id_personalmedico) AS pacientes,
  (SELECT count(DISTINCT s.id_hospitalizacion) FROM s WHERE s.id_medico = m.id_personalmedico) AS estancias,
  EXISTS (SELECT 1 FROM contratacion k WHERE k.id_personalmedico = m.id_personalmedico
          AND (k.fechafin IS NULL OR k.fechafin >= DATE '2026-06-30')) AS contratado
FROM personalmedico m
