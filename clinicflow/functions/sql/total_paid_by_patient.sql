WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1), d AS (SELECT DISTINCT * FROM detallecita),
t AS (SELECT c.id_persona, sum(d.pago) AS s FROM d JOIN cur c ON c.id_cita = d.id_cita GROUP BY 1)
SELECT p.id_persona, 'Total pagado por paciente' AS descripcion,
       CAST(coalesce(t.s, 0) AS DECIMAL(20,2)) AS total_pagado
FROM persona p LEFT JOIN t ON t.id_persona = p.id_persona
