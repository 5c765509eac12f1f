WITH r AS (SELECT DISTINCT * FROM cita)
SELECT date_trunc('month', fechahora)::DATE AS mes, count(*) AS filas,
       count(*) FILTER (WHERE registrado - fechahora > INTERVAL 72 HOURS) AS tardias
FROM r GROUP BY 1
