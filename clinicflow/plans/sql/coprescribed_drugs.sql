WITH g AS (
  SELECT DISTINCT d.id_cita, r.id_medicamento FROM receta r JOIN detallecita d USING (id_detallecita)
),
n AS (SELECT id_medicamento, count(*) AS n FROM g GROUP BY 1)
SELECT a.id_medicamento AS id_medicamento_a, b.id_medicamento AS id_medicamento_b, count(*) AS citas,
       any_value(na.n) AS citas_a, any_value(nb.n) AS citas_b,
       count(*) * (SELECT count(DISTINCT id_cita) FROM g) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM g a JOIN g b ON a.id_cita = b.id_cita AND a.id_medicamento < b.id_medicamento
JOIN n na ON na.id_medicamento = a.id_medicamento JOIN n nb ON nb.id_medicamento = b.id_medicamento
GROUP BY 1, 2
