WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1), d AS (SELECT DISTINCT * FROM detallecita)
SELECT date_trunc('month', c.fechahora)::DATE AS mes, k.nombre AS metodopago,
       CAST(sum(d.pago) AS DECIMAL(20,2)) AS totalrecaudado, count(*) AS lineas
FROM d JOIN cur c ON c.id_cita = d.id_cita
JOIN catalogo k ON k.dominio = 'metodopago' AND k.codigo = d.id_metodopago
GROUP BY 1, 2
