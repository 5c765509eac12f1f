WITH s AS (SELECT DISTINCT * FROM hospitalizacion WHERE fechaalta IS NULL OR fechaalta >= fechaingreso),
cal AS (SELECT CAST(d AS DATE) AS dia FROM generate_series(DATE '2023-01-01', DATE '2026-06-30', INTERVAL 1 DAY) t(d))
SELECT cal.dia,
  (SELECT count(*) FROM s WHERE s.fechaingreso = cal.dia) AS ingresados,
  (SELECT count(*) FROM s WHERE s.fechaingreso <= cal.dia AND (s.fechaalta IS NULL OR s.fechaalta > cal.dia)) AS internados,
  (SELECT count(*) FROM s WHERE s.fechaalta = cal.dia) AS altas
FROM cal
