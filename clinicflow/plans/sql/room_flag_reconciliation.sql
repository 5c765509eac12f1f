WITH s AS (SELECT DISTINCT * FROM hospitalizacion),
r AS (SELECT h.id_habitacion, h.disponible,
             (SELECT count(DISTINCT s.id_hospitalizacion) FROM s
              WHERE s.id_habitacion = h.id_habitacion AND s.fechaalta IS NULL) AS abiertas
      FROM habitacion h)
SELECT id_habitacion, 'libre_con_estancia' AS problema, disponible, abiertas FROM r WHERE disponible AND abiertas > 0
UNION ALL
SELECT id_habitacion, 'ocupada_sin_estancia', disponible, abiertas FROM r WHERE NOT disponible AND abiertas = 0
UNION ALL
SELECT id_habitacion, 'varias_abiertas', disponible, abiertas FROM r WHERE abiertas > 1
