WITH d AS (SELECT DISTINCT * FROM detallecita)
SELECT k.nombre AS metodopago, CAST(sum(d.pago) AS DECIMAL(20,2)) AS totalrecaudado
FROM d JOIN catalogo k ON k.dominio = 'metodopago' AND k.codigo = d.id_metodopago
GROUP BY k.nombre
