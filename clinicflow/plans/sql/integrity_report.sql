SELECT 'catalogo' AS tabla, 'not_null' AS restriccion, 'id_catalogo' AS columna, CAST(t.id_catalogo AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM catalogo) t WHERE t.id_catalogo IS NULL
UNION ALL
SELECT 'catalogo' AS tabla, 'not_null' AS restriccion, 'dominio' AS columna, CAST(t.id_catalogo AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM catalogo) t WHERE t.dominio IS NULL
UNION ALL
SELECT 'catalogo' AS tabla, 'not_null' AS restriccion, 'codigo' AS columna, CAST(t.id_catalogo AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM catalogo) t WHERE t.codigo IS NULL
UNION ALL
SELECT 'catalogo' AS tabla, 'not_null' AS restriccion, 'nombre' AS columna, CAST(t.id_catalogo AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM catalogo) t WHERE t.nombre IS NULL
UNION ALL
SELECT 'catalogo' AS tabla, 'not_null' AS restriccion, 'horainicio' AS columna, CAST(t.id_catalogo AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM catalogo) t WHERE t.dominio = 'turno' AND t.horainicio IS NULL
UNION ALL
SELECT 'catalogo' AS tabla, 'not_null' AS restriccion, 'horafin' AS columna, CAST(t.id_catalogo AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM catalogo) t WHERE t.dominio = 'turno' AND t.horafin IS NULL
UNION ALL
SELECT 'catalogo' AS tabla, 'length' AS restriccion, 'nombre' AS columna, CAST(t.id_catalogo AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM catalogo) t WHERE length(rtrim(t.nombre)) > CASE t.dominio WHEN 'especialidad' THEN 50 WHEN 'metodopago' THEN 50 WHEN 'turno' THEN 50 WHEN 'tipoexamen' THEN 100 WHEN 'unidad' THEN 100 WHEN 'tipocontacto' THEN 255 END
UNION ALL
SELECT 'catalogo', 'primary_key', 'id_catalogo', CAST(id_catalogo AS VARCHAR) FROM (SELECT DISTINCT * FROM catalogo) t WHERE id_catalogo IS NOT NULL GROUP BY id_catalogo HAVING count(*) > 1
UNION ALL
SELECT 'medicamento' AS tabla, 'not_null' AS restriccion, 'id_medicamento' AS columna, CAST(t.id_medicamento AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM medicamento) t WHERE t.id_medicamento IS NULL
UNION ALL
SELECT 'medicamento' AS tabla, 'not_null' AS restriccion, 'atc' AS columna, CAST(t.id_medicamento AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM medicamento) t WHERE t.atc IS NULL
UNION ALL
SELECT 'medicamento' AS tabla, 'not_null' AS restriccion, 'nombre' AS columna, CAST(t.id_medicamento AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM medicamento) t WHERE t.nombre IS NULL
UNION ALL
SELECT 'medicamento' AS tabla, 'not_null' AS restriccion, 'descripcion' AS columna, CAST(t.id_medicamento AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM medicamento) t WHERE t.descripcion IS NULL
UNION ALL
SELECT 'medicamento' AS tabla, 'not_null' AS restriccion, 'preciounitario' AS columna, CAST(t.id_medicamento AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM medicamento) t WHERE t.preciounitario IS NULL
UNION ALL
SELECT 'medicamento' AS tabla, 'length' AS restriccion, 'atc' AS columna, CAST(t.id_medicamento AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM medicamento) t WHERE length(rtrim(t.atc)) > 150
UNION ALL
SELECT 'medicamento' AS tabla, 'length' AS restriccion, 'nombre' AS columna, CAST(t.id_medicamento AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM medicamento) t WHERE length(rtrim(t.nombre)) > 100
UNION ALL
SELECT 'medicamento', 'primary_key', 'id_medicamento', CAST(id_medicamento AS VARCHAR) FROM (SELECT DISTINCT * FROM medicamento) t WHERE id_medicamento IS NOT NULL GROUP BY id_medicamento HAVING count(*) > 1
UNION ALL
SELECT 'medicamento' AS tabla, 'unique' AS restriccion, 'atc' AS columna, CAST(t.id_medicamento AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM medicamento) t WHERE t.atc IS NOT NULL AND (SELECT count(*) FROM (SELECT DISTINCT * FROM medicamento) q WHERE q.atc = t.atc) > 1
UNION ALL
SELECT 'habitacion' AS tabla, 'not_null' AS restriccion, 'id_habitacion' AS columna, CAST(t.id_habitacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM habitacion) t WHERE t.id_habitacion IS NULL
UNION ALL
SELECT 'habitacion' AS tabla, 'not_null' AS restriccion, 'numero' AS columna, CAST(t.id_habitacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM habitacion) t WHERE t.numero IS NULL
UNION ALL
SELECT 'habitacion' AS tabla, 'not_null' AS restriccion, 'disponible' AS columna, CAST(t.id_habitacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM habitacion) t WHERE t.disponible IS NULL
UNION ALL
SELECT 'habitacion' AS tabla, 'length' AS restriccion, 'numero' AS columna, CAST(t.id_habitacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM habitacion) t WHERE length(rtrim(t.numero)) > 10
UNION ALL
SELECT 'habitacion', 'primary_key', 'id_habitacion', CAST(id_habitacion AS VARCHAR) FROM (SELECT DISTINCT * FROM habitacion) t WHERE id_habitacion IS NOT NULL GROUP BY id_habitacion HAVING count(*) > 1
UNION ALL
SELECT 'existencia' AS tabla, 'not_null' AS restriccion, 'id_existencia' AS columna, CAST(t.id_existencia AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM existencia) t WHERE t.id_existencia IS NULL
UNION ALL
SELECT 'existencia' AS tabla, 'not_null' AS restriccion, 'id_unidad' AS columna, CAST(t.id_existencia AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM existencia) t WHERE t.id_unidad IS NULL
UNION ALL
SELECT 'existencia' AS tabla, 'not_null' AS restriccion, 'cantidad' AS columna, CAST(t.id_existencia AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM existencia) t WHERE t.cantidad IS NULL
UNION ALL
SELECT 'existencia' AS tabla, 'length' AS restriccion, 'equipo' AS columna, CAST(t.id_existencia AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM existencia) t WHERE length(rtrim(t.equipo)) > 100
UNION ALL
SELECT 'existencia', 'primary_key', 'id_existencia', CAST(id_existencia AS VARCHAR) FROM (SELECT DISTINCT * FROM existencia) t WHERE id_existencia IS NOT NULL GROUP BY id_existencia HAVING count(*) > 1
UNION ALL
SELECT 'existencia' AS tabla, 'foreign_key' AS restriccion, 'id_unidad' AS columna, CAST(t.id_existencia AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM existencia) t WHERE t.id_unidad IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalogo p WHERE p.dominio = 'unidad' AND p.codigo = t.id_unidad)
UNION ALL
SELECT 'existencia' AS tabla, 'foreign_key' AS restriccion, 'id_medicamento' AS columna, CAST(t.id_existencia AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM existencia) t WHERE t.id_medicamento IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM medicamento) p WHERE p.id_medicamento = t.id_medicamento)
UNION ALL
SELECT 'persona' AS tabla, 'not_null' AS restriccion, 'id_persona' AS columna, CAST(t.id_persona AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM persona) t WHERE t.id_persona IS NULL
UNION ALL
SELECT 'persona' AS tabla, 'not_null' AS restriccion, 'nombre' AS columna, CAST(t.id_persona AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM persona) t WHERE t.nombre IS NULL
UNION ALL
SELECT 'persona' AS tabla, 'not_null' AS restriccion, 'apellidopaterno' AS columna, CAST(t.id_persona AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM persona) t WHERE t.apellidopaterno IS NULL
UNION ALL
SELECT 'persona' AS tabla, 'allowed_values' AS restriccion, 'genero' AS columna, CAST(t.id_persona AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM persona) t WHERE t.genero NOT IN ('Masculino', 'Femenino', 'Otro')
UNION ALL
SELECT 'persona' AS tabla, 'length' AS restriccion, 'ci' AS columna, CAST(t.id_persona AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM persona) t WHERE length(rtrim(t.ci)) > 50
UNION ALL
SELECT 'persona' AS tabla, 'length' AS restriccion, 'nombre' AS columna, CAST(t.id_persona AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM persona) t WHERE length(rtrim(t.nombre)) > 100
UNION ALL
SELECT 'persona' AS tabla, 'length' AS restriccion, 'apellidopaterno' AS columna, CAST(t.id_persona AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM persona) t WHERE length(rtrim(t.apellidopaterno)) > 100
UNION ALL
SELECT 'persona' AS tabla, 'length' AS restriccion, 'apellidomaterno' AS columna, CAST(t.id_persona AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM persona) t WHERE length(rtrim(t.apellidomaterno)) > 100
UNION ALL
SELECT 'persona' AS tabla, 'length' AS restriccion, 'genero' AS columna, CAST(t.id_persona AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM persona) t WHERE length(rtrim(t.genero)) > 100
UNION ALL
SELECT 'persona', 'primary_key', 'id_persona', CAST(id_persona AS VARCHAR) FROM (SELECT DISTINCT * FROM persona) t WHERE id_persona IS NOT NULL GROUP BY id_persona HAVING count(*) > 1
UNION ALL
SELECT 'persona' AS tabla, 'unique' AS restriccion, 'ci' AS columna, CAST(t.id_persona AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM persona) t WHERE t.ci IS NOT NULL AND (SELECT count(*) FROM (SELECT DISTINCT * FROM persona) q WHERE q.ci = t.ci) > 1
UNION ALL
SELECT 'personacontacto' AS tabla, 'not_null' AS restriccion, 'id_personacontacto' AS columna, CAST(t.id_personacontacto AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personacontacto) t WHERE t.id_personacontacto IS NULL
UNION ALL
SELECT 'personacontacto' AS tabla, 'not_null' AS restriccion, 'fechainicio' AS columna, CAST(t.id_personacontacto AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personacontacto) t WHERE t.fechainicio IS NULL
UNION ALL
SELECT 'personacontacto' AS tabla, 'date_order' AS restriccion, 'fechafin' AS columna, CAST(t.id_personacontacto AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personacontacto) t WHERE t.fechafin < t.fechainicio
UNION ALL
SELECT 'personacontacto' AS tabla, 'length' AS restriccion, 'numero' AS columna, CAST(t.id_personacontacto AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personacontacto) t WHERE length(rtrim(t.numero)) > 255
UNION ALL
SELECT 'personacontacto', 'primary_key', 'id_personacontacto', CAST(id_personacontacto AS VARCHAR) FROM (SELECT DISTINCT * FROM personacontacto) t WHERE id_personacontacto IS NOT NULL GROUP BY id_personacontacto HAVING count(*) > 1
UNION ALL
SELECT 'personacontacto' AS tabla, 'foreign_key' AS restriccion, 'id_persona' AS columna, CAST(t.id_personacontacto AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personacontacto) t WHERE t.id_persona IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM persona) p WHERE p.id_persona = t.id_persona)
UNION ALL
SELECT 'personacontacto' AS tabla, 'foreign_key' AS restriccion, 'id_tipocontacto' AS columna, CAST(t.id_personacontacto AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personacontacto) t WHERE t.id_tipocontacto IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalogo p WHERE p.dominio = 'tipocontacto' AND p.codigo = t.id_tipocontacto)
UNION ALL
SELECT 'personalmedico' AS tabla, 'not_null' AS restriccion, 'id_personalmedico' AS columna, CAST(t.id_personalmedico AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personalmedico) t WHERE t.id_personalmedico IS NULL
UNION ALL
SELECT 'personalmedico' AS tabla, 'not_null' AS restriccion, 'id_persona' AS columna, CAST(t.id_personalmedico AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personalmedico) t WHERE t.id_persona IS NULL
UNION ALL
SELECT 'personalmedico' AS tabla, 'not_null' AS restriccion, 'id_especialidad' AS columna, CAST(t.id_personalmedico AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personalmedico) t WHERE t.id_especialidad IS NULL
UNION ALL
SELECT 'personalmedico' AS tabla, 'not_null' AS restriccion, 'id_turno' AS columna, CAST(t.id_personalmedico AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personalmedico) t WHERE t.id_turno IS NULL
UNION ALL
SELECT 'personalmedico', 'primary_key', 'id_personalmedico', CAST(id_personalmedico AS VARCHAR) FROM (SELECT DISTINCT * FROM personalmedico) t WHERE id_personalmedico IS NOT NULL GROUP BY id_personalmedico HAVING count(*) > 1
UNION ALL
SELECT 'personalmedico' AS tabla, 'foreign_key' AS restriccion, 'id_persona' AS columna, CAST(t.id_personalmedico AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personalmedico) t WHERE t.id_persona IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM persona) p WHERE p.id_persona = t.id_persona)
UNION ALL
SELECT 'personalmedico' AS tabla, 'foreign_key' AS restriccion, 'id_especialidad' AS columna, CAST(t.id_personalmedico AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personalmedico) t WHERE t.id_especialidad IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalogo p WHERE p.dominio = 'especialidad' AND p.codigo = t.id_especialidad)
UNION ALL
SELECT 'personalmedico' AS tabla, 'foreign_key' AS restriccion, 'id_turno' AS columna, CAST(t.id_personalmedico AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM personalmedico) t WHERE t.id_turno IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalogo p WHERE p.dominio = 'turno' AND p.codigo = t.id_turno)
UNION ALL
SELECT 'contratacion' AS tabla, 'not_null' AS restriccion, 'id_contratacion' AS columna, CAST(t.id_contratacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM contratacion) t WHERE t.id_contratacion IS NULL
UNION ALL
SELECT 'contratacion' AS tabla, 'not_null' AS restriccion, 'id_personalmedico' AS columna, CAST(t.id_contratacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM contratacion) t WHERE t.id_personalmedico IS NULL
UNION ALL
SELECT 'contratacion' AS tabla, 'not_null' AS restriccion, 'fechainicio' AS columna, CAST(t.id_contratacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM contratacion) t WHERE t.fechainicio IS NULL
UNION ALL
SELECT 'contratacion' AS tabla, 'not_null' AS restriccion, 'salario' AS columna, CAST(t.id_contratacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM contratacion) t WHERE t.salario IS NULL
UNION ALL
SELECT 'contratacion' AS tabla, 'date_order' AS restriccion, 'fechafin' AS columna, CAST(t.id_contratacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM contratacion) t WHERE t.fechafin < t.fechainicio
UNION ALL
SELECT 'contratacion', 'primary_key', 'id_contratacion', CAST(id_contratacion AS VARCHAR) FROM (SELECT DISTINCT * FROM contratacion) t WHERE id_contratacion IS NOT NULL GROUP BY id_contratacion HAVING count(*) > 1
UNION ALL
SELECT 'contratacion' AS tabla, 'foreign_key' AS restriccion, 'id_personalmedico' AS columna, CAST(t.id_contratacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM contratacion) t WHERE t.id_personalmedico IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM personalmedico) p WHERE p.id_personalmedico = t.id_personalmedico)
UNION ALL
SELECT 'cita' AS tabla, 'not_null' AS restriccion, 'id_cita' AS columna, CAST(t.id_cita AS VARCHAR) AS clave FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1) t WHERE t.id_cita IS NULL
UNION ALL
SELECT 'cita' AS tabla, 'not_null' AS restriccion, 'id_persona' AS columna, CAST(t.id_cita AS VARCHAR) AS clave FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1) t WHERE t.id_persona IS NULL
UNION ALL
SELECT 'cita' AS tabla, 'not_null' AS restriccion, 'id_medico' AS columna, CAST(t.id_cita AS VARCHAR) AS clave FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1) t WHERE t.id_medico IS NULL
UNION ALL
SELECT 'cita' AS tabla, 'not_null' AS restriccion, 'estado' AS columna, CAST(t.id_cita AS VARCHAR) AS clave FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1) t WHERE t.estado IS NULL
UNION ALL
SELECT 'cita' AS tabla, 'not_null' AS restriccion, 'fechahora' AS columna, CAST(t.id_cita AS VARCHAR) AS clave FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1) t WHERE t.fechahora IS NULL
UNION ALL
SELECT 'cita' AS tabla, 'not_null' AS restriccion, 'registrado' AS columna, CAST(t.id_cita AS VARCHAR) AS clave FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1) t WHERE t.registrado IS NULL
UNION ALL
SELECT 'cita', 'primary_key', 'id_cita', CAST(id_cita AS VARCHAR) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1) t WHERE id_cita IS NOT NULL GROUP BY id_cita HAVING count(*) > 1
UNION ALL
SELECT 'cita' AS tabla, 'foreign_key' AS restriccion, 'id_persona' AS columna, CAST(t.id_cita AS VARCHAR) AS clave FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1) t WHERE t.id_persona IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM persona) p WHERE p.id_persona = t.id_persona)
UNION ALL
SELECT 'cita' AS tabla, 'foreign_key' AS restriccion, 'id_medico' AS columna, CAST(t.id_cita AS VARCHAR) AS clave FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1) t WHERE t.id_medico IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM personalmedico) p WHERE p.id_personalmedico = t.id_medico)
UNION ALL
SELECT 'detallecita' AS tabla, 'not_null' AS restriccion, 'id_detallecita' AS columna, CAST(t.id_detallecita AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM detallecita) t WHERE t.id_detallecita IS NULL
UNION ALL
SELECT 'detallecita' AS tabla, 'not_null' AS restriccion, 'id_cita' AS columna, CAST(t.id_detallecita AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM detallecita) t WHERE t.id_cita IS NULL
UNION ALL
SELECT 'detallecita' AS tabla, 'not_null' AS restriccion, 'motivo' AS columna, CAST(t.id_detallecita AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM detallecita) t WHERE t.motivo IS NULL
UNION ALL
SELECT 'detallecita' AS tabla, 'not_null' AS restriccion, 'id_metodopago' AS columna, CAST(t.id_detallecita AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM detallecita) t WHERE t.id_metodopago IS NULL
UNION ALL
SELECT 'detallecita' AS tabla, 'not_null' AS restriccion, 'pago' AS columna, CAST(t.id_detallecita AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM detallecita) t WHERE t.pago IS NULL
UNION ALL
SELECT 'detallecita', 'primary_key', 'id_detallecita', CAST(id_detallecita AS VARCHAR) FROM (SELECT DISTINCT * FROM detallecita) t WHERE id_detallecita IS NOT NULL GROUP BY id_detallecita HAVING count(*) > 1
UNION ALL
SELECT 'detallecita' AS tabla, 'foreign_key' AS restriccion, 'id_cita' AS columna, CAST(t.id_detallecita AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM detallecita) t WHERE t.id_cita IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) AS rn FROM cita) WHERE rn = 1) p WHERE p.id_cita = t.id_cita)
UNION ALL
SELECT 'detallecita' AS tabla, 'foreign_key' AS restriccion, 'id_metodopago' AS columna, CAST(t.id_detallecita AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM detallecita) t WHERE t.id_metodopago IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalogo p WHERE p.dominio = 'metodopago' AND p.codigo = t.id_metodopago)
UNION ALL
SELECT 'receta' AS tabla, 'not_null' AS restriccion, 'id_receta' AS columna, CAST(t.id_receta AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM receta) t WHERE t.id_receta IS NULL
UNION ALL
SELECT 'receta' AS tabla, 'not_null' AS restriccion, 'id_detallecita' AS columna, CAST(t.id_receta AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM receta) t WHERE t.id_detallecita IS NULL
UNION ALL
SELECT 'receta' AS tabla, 'not_null' AS restriccion, 'id_medicamento' AS columna, CAST(t.id_receta AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM receta) t WHERE t.id_medicamento IS NULL
UNION ALL
SELECT 'receta' AS tabla, 'not_null' AS restriccion, 'cantidad' AS columna, CAST(t.id_receta AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM receta) t WHERE t.cantidad IS NULL
UNION ALL
SELECT 'receta' AS tabla, 'not_null' AS restriccion, 'dosis' AS columna, CAST(t.id_receta AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM receta) t WHERE t.dosis IS NULL
UNION ALL
SELECT 'receta' AS tabla, 'length' AS restriccion, 'dosis' AS columna, CAST(t.id_receta AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM receta) t WHERE length(rtrim(t.dosis)) > 255
UNION ALL
SELECT 'receta', 'primary_key', 'id_receta', CAST(id_receta AS VARCHAR) FROM (SELECT DISTINCT * FROM receta) t WHERE id_receta IS NOT NULL GROUP BY id_receta HAVING count(*) > 1
UNION ALL
SELECT 'receta' AS tabla, 'foreign_key' AS restriccion, 'id_detallecita' AS columna, CAST(t.id_receta AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM receta) t WHERE t.id_detallecita IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM detallecita) p WHERE p.id_detallecita = t.id_detallecita)
UNION ALL
SELECT 'receta' AS tabla, 'foreign_key' AS restriccion, 'id_medicamento' AS columna, CAST(t.id_receta AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM receta) t WHERE t.id_medicamento IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM medicamento) p WHERE p.id_medicamento = t.id_medicamento)
UNION ALL
SELECT 'hospitalizacion' AS tabla, 'not_null' AS restriccion, 'id_hospitalizacion' AS columna, CAST(t.id_hospitalizacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM hospitalizacion) t WHERE t.id_hospitalizacion IS NULL
UNION ALL
SELECT 'hospitalizacion' AS tabla, 'not_null' AS restriccion, 'id_paciente' AS columna, CAST(t.id_hospitalizacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM hospitalizacion) t WHERE t.id_paciente IS NULL
UNION ALL
SELECT 'hospitalizacion' AS tabla, 'not_null' AS restriccion, 'id_habitacion' AS columna, CAST(t.id_hospitalizacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM hospitalizacion) t WHERE t.id_habitacion IS NULL
UNION ALL
SELECT 'hospitalizacion' AS tabla, 'not_null' AS restriccion, 'id_medico' AS columna, CAST(t.id_hospitalizacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM hospitalizacion) t WHERE t.id_medico IS NULL
UNION ALL
SELECT 'hospitalizacion' AS tabla, 'not_null' AS restriccion, 'fechaingreso' AS columna, CAST(t.id_hospitalizacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM hospitalizacion) t WHERE t.fechaingreso IS NULL
UNION ALL
SELECT 'hospitalizacion' AS tabla, 'not_null' AS restriccion, 'registrado' AS columna, CAST(t.id_hospitalizacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM hospitalizacion) t WHERE t.registrado IS NULL
UNION ALL
SELECT 'hospitalizacion' AS tabla, 'date_order' AS restriccion, 'fechaalta' AS columna, CAST(t.id_hospitalizacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM hospitalizacion) t WHERE t.fechaalta < t.fechaingreso
UNION ALL
SELECT 'hospitalizacion', 'primary_key', 'id_hospitalizacion', CAST(id_hospitalizacion AS VARCHAR) FROM (SELECT DISTINCT * FROM hospitalizacion) t WHERE id_hospitalizacion IS NOT NULL GROUP BY id_hospitalizacion HAVING count(*) > 1
UNION ALL
SELECT 'hospitalizacion' AS tabla, 'foreign_key' AS restriccion, 'id_paciente' AS columna, CAST(t.id_hospitalizacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM hospitalizacion) t WHERE t.id_paciente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM persona) p WHERE p.id_persona = t.id_paciente)
UNION ALL
SELECT 'hospitalizacion' AS tabla, 'foreign_key' AS restriccion, 'id_habitacion' AS columna, CAST(t.id_hospitalizacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM hospitalizacion) t WHERE t.id_habitacion IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM habitacion) p WHERE p.id_habitacion = t.id_habitacion)
UNION ALL
SELECT 'hospitalizacion' AS tabla, 'foreign_key' AS restriccion, 'id_medico' AS columna, CAST(t.id_hospitalizacion AS VARCHAR) AS clave FROM (SELECT DISTINCT * FROM hospitalizacion) t WHERE t.id_medico IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM personalmedico) p WHERE p.id_personalmedico = t.id_medico)
UNION ALL
SELECT 'resultadoexamen', 'not_null', 'id_resultadoexamen', CAST(t.id_resultadoexamen AS VARCHAR) FROM (SELECT DISTINCT * FROM resultadoexamen) t WHERE t.id_resultadoexamen IS NULL
UNION ALL
SELECT 'resultadoexamen', 'not_null', 'id_persona', CAST(t.id_resultadoexamen AS VARCHAR) FROM (SELECT DISTINCT * FROM resultadoexamen) t WHERE t.id_persona IS NULL
UNION ALL
SELECT 'resultadoexamen', 'not_null', 'id_tipoexamen', CAST(t.id_resultadoexamen AS VARCHAR) FROM (SELECT DISTINCT * FROM resultadoexamen) t WHERE t.id_tipoexamen IS NULL
UNION ALL
SELECT 'resultadoexamen', 'not_null', 'resultado', CAST(t.id_resultadoexamen AS VARCHAR) FROM (SELECT DISTINCT * FROM resultadoexamen) t WHERE t.resultado IS NULL
UNION ALL
SELECT 'resultadoexamen', 'not_null', 'registrado', CAST(t.id_resultadoexamen AS VARCHAR) FROM (SELECT DISTINCT * FROM resultadoexamen) t WHERE t.registrado IS NULL
UNION ALL
SELECT 'resultadoexamen', 'primary_key', 'id_resultadoexamen', CAST(id_resultadoexamen AS VARCHAR) FROM (SELECT DISTINCT * FROM resultadoexamen) t WHERE id_resultadoexamen IS NOT NULL GROUP BY id_resultadoexamen HAVING count(*) > 1
UNION ALL
SELECT 'resultadoexamen', 'foreign_key', 'id_persona', CAST(t.id_resultadoexamen AS VARCHAR) FROM (SELECT DISTINCT * FROM resultadoexamen) t WHERE t.id_persona IS NOT NULL AND t.id_persona NOT IN (SELECT id_persona FROM persona WHERE id_persona IS NOT NULL)
UNION ALL
SELECT 'resultadoexamen', 'foreign_key', 'id_tipoexamen', CAST(t.id_resultadoexamen AS VARCHAR) FROM (SELECT DISTINCT * FROM resultadoexamen) t WHERE t.id_tipoexamen IS NOT NULL AND t.id_tipoexamen NOT IN (SELECT codigo FROM catalogo WHERE dominio = 'tipoexamen')
