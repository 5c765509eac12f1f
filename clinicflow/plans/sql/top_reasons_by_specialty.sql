WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1), d AS (SELECT DISTINCT * FROM detallecita),
g AS (SELECT e.nombre AS especialidad, lower(regexp_replace(d.motivo, '^[ \t]+|[ \t]+$', '', 'g')) AS motivo, count(*) AS lineas
      FROM d JOIN cur c ON c.id_cita = d.id_cita
      JOIN personalmedico m ON m.id_personalmedico = c.id_medico
      JOIN catalogo e ON e.dominio = 'especialidad' AND e.codigo = m.id_especialidad
      GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY especialidad ORDER BY lineas DESC, motivo) AS INTEGER) AS rango FROM g)
SELECT especialidad, motivo, lineas, rango FROM r WHERE rango <= 3
