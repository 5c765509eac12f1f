WITH c AS (SELECT * FROM contratacion WHERE fechafin IS NULL OR fechafin >= fechainicio)
SELECT a.id_personalmedico, a.id_contratacion AS id_contratacion_a, b.id_contratacion AS id_contratacion_b,
       CASE WHEN a.fechafin IS NULL AND b.fechafin IS NULL THEN NULL
            ELSE CAST(least(coalesce(a.fechafin, DATE '9999-12-31'), coalesce(b.fechafin, DATE '9999-12-31'))
                      - greatest(a.fechainicio, b.fechainicio) + 1 AS INTEGER) END AS dias_comunes
FROM c a JOIN c b ON a.id_personalmedico = b.id_personalmedico AND a.id_contratacion < b.id_contratacion
WHERE a.fechainicio <= coalesce(b.fechafin, DATE '9999-12-31') AND b.fechainicio <= coalesce(a.fechafin, DATE '9999-12-31')
