SELECT m.id_medicamento, CAST(coalesce(sum(e.cantidad), 0) AS BIGINT) AS total
FROM medicamento m LEFT JOIN existencia e ON e.id_medicamento = m.id_medicamento
GROUP BY m.id_medicamento
