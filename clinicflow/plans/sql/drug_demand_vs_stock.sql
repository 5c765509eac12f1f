WITH r AS (SELECT DISTINCT * FROM receta),
dm AS (SELECT id_medicamento, count(*) AS recetas, sum(cantidad) AS u FROM r GROUP BY 1),
st AS (SELECT id_medicamento, sum(cantidad) AS s FROM existencia WHERE id_medicamento IS NOT NULL GROUP BY 1)
SELECT m.id_medicamento, m.nombre, coalesce(dm.recetas, 0) AS recetas,
       CAST(coalesce(dm.u, 0) AS BIGINT) AS unidades_recetadas, CAST(coalesce(st.s, 0) AS BIGINT) AS stock,
       CAST(greatest(coalesce(dm.u, 0) - coalesce(st.s, 0), 0) AS BIGINT) AS faltante
FROM medicamento m LEFT JOIN dm USING (id_medicamento) LEFT JOIN st USING (id_medicamento)
