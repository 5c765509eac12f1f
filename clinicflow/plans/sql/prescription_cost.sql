WITH r AS (SELECT DISTINCT * FROM receta)
SELECT r.id_receta, m.nombre, r.cantidad, m.preciounitario,
       CAST(r.cantidad * m.preciounitario AS DECIMAL(21,2)) AS total
FROM r JOIN medicamento m ON m.id_medicamento = r.id_medicamento
