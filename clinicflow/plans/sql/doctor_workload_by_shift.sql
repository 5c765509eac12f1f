WITH v AS (SELECT * FROM cita QUALIFY row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) = 1),
t AS (SELECT v.id_medico, v.fechahora, CAST(v.fechahora AS TIME) AS hora, CAST(k.horainicio AS TIME) AS desde, CAST(k.horafin AS TIME) AS hasta
      FROM v LEFT JOIN personalmedico m ON m.id_personalmedico = v.id_medico
             LEFT JOIN catalogo k ON k.dominio = 'turno' AND k.codigo = m.id_turno)
SELECT id_medico, CAST(fechahora AS DATE) AS fecha,
       CASE WHEN desde < hasta AND hora >= desde AND hora < hasta THEN 'turno'
            WHEN desde >= hasta AND hora >= desde THEN 'antes_medianoche'
            WHEN desde >= hasta AND hora < hasta THEN 'tras_medianoche' ELSE 'fuera' END AS tramo, count(*) AS citas
FROM t GROUP BY ALL
