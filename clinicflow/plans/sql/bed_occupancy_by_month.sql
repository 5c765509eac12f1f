WITH s AS (SELECT DISTINCT * FROM hospitalizacion WHERE fechaalta IS NULL OR fechaalta >= fechaingreso),
cal AS (SELECT CAST(d AS DATE) AS dia FROM generate_series(DATE '2023-01-01', DATE '2026-06-30', INTERVAL 1 DAY) t(d)),
used AS (SELECT date_trunc('month', cal.dia)::DATE AS mes, count(s.id_hospitalizacion) AS camas
         FROM cal LEFT JOIN s ON s.fechaingreso <= cal.dia AND (s.fechaalta IS NULL OR s.fechaalta > cal.dia)
         GROUP BY 1),
days AS (SELECT date_trunc('month', dia)::DATE AS mes, count(*) AS dias FROM cal GROUP BY 1)
SELECT u.mes, CAST(u.camas AS BIGINT) AS dias_cama,
       CAST(u.camas AS DOUBLE) / (d.dias * (SELECT count(*) FROM habitacion)) AS ocupacion
FROM used u JOIN days d USING (mes)
