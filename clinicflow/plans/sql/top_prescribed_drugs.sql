WITH r AS (SELECT DISTINCT * FROM receta),
j AS (SELECT m.nombre, r.dosis FROM r JOIN medicamento m ON m.id_medicamento = r.id_medicamento),
tot AS (SELECT nombre, count(*) AS vecesrecetado FROM j GROUP BY nombre),
dc AS (SELECT nombre, dosis, count(*) AS c FROM j GROUP BY nombre, dosis),
md AS (SELECT nombre, dosis FROM (
         SELECT *, row_number() OVER (PARTITION BY nombre ORDER BY c DESC, dosis) AS rn FROM dc)
       WHERE rn = 1)
SELECT tot.nombre AS medicamento, tot.vecesrecetado, md.dosis AS dosismascomun
FROM tot JOIN md USING (nombre)
ORDER BY vecesrecetado DESC, medicamento
LIMIT 10
