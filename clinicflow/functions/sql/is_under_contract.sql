SELECT m.id_personalmedico,
       EXISTS (SELECT 1 FROM contratacion c WHERE c.id_personalmedico = m.id_personalmedico
               AND (c.fechafin IS NULL OR c.fechafin >= DATE '2026-06-30')) AS contratado
FROM personalmedico m
