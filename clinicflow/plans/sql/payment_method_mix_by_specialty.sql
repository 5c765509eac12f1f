WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1), d AS (SELECT DISTINCT * FROM detallecita),
g AS (SELECT e.nombre AS especialidad, k.nombre AS metodopago, CAST(sum(d.pago) AS DECIMAL(20,2)) AS total
      FROM d JOIN cur c ON c.id_cita = d.id_cita
      JOIN personalmedico m ON m.id_personalmedico = c.id_medico
      JOIN catalogo e ON e.dominio = 'especialidad' AND e.codigo = m.id_especialidad
      JOIN catalogo k ON k.dominio = 'metodopago' AND k.codigo = d.id_metodopago
      GROUP BY 1, 2)
SELECT especialidad, metodopago, total,
       CASE WHEN sum(total) OVER (PARTITION BY especialidad) = 0 THEN NULL
            ELSE CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY especialidad) AS DOUBLE) END AS proporcion
FROM g
