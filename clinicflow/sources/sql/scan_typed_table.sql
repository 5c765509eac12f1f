SELECT 'resultadoexamen' AS tabla, count(*) AS filas, 5 AS columnas,
       count(id_resultadoexamen) + count(id_persona) + count(id_tipoexamen) + count(resultado) + count(registrado) AS valores
FROM resultadoexamen
UNION ALL
SELECT 'ordenalta' AS tabla, count(*) AS filas, 4 AS columnas,
       count(id_ordenalta) + count(id_hospitalizacion) + count(fechaalta) + count(registrado) AS valores
FROM ordenalta
UNION ALL
SELECT 'movimientoalmacen' AS tabla, count(*) AS filas, 6 AS columnas,
       count(id_movimientoalmacen) + count(id_unidad) + count(id_medicamento) + count(id_receta) + count(fecha) + count(cantidad) AS valores
FROM movimientoalmacen
UNION ALL
SELECT 'catalogo' AS tabla, count(*) AS filas, 6 AS columnas,
       count(id_catalogo) + count(dominio) + count(codigo) + count(nombre) + count(horainicio) + count(horafin) AS valores
FROM catalogo
UNION ALL
SELECT 'medicamento' AS tabla, count(*) AS filas, 5 AS columnas,
       count(id_medicamento) + count(atc) + count(nombre) + count(descripcion) + count(preciounitario) AS valores
FROM medicamento
UNION ALL
SELECT 'habitacion' AS tabla, count(*) AS filas, 3 AS columnas,
       count(id_habitacion) + count(numero) + count(disponible) AS valores
FROM habitacion
UNION ALL
SELECT 'existencia' AS tabla, count(*) AS filas, 6 AS columnas,
       count(id_existencia) + count(id_unidad) + count(id_medicamento) + count(id_equipamiento) + count(equipo) + count(cantidad) AS valores
FROM existencia
UNION ALL
SELECT 'persona' AS tabla, count(*) AS filas, 6 AS columnas,
       count(id_persona) + count(ci) + count(nombre) + count(apellidopaterno) + count(apellidomaterno) + count(genero) AS valores
FROM persona
UNION ALL
SELECT 'personacontacto' AS tabla, count(*) AS filas, 7 AS columnas,
       count(id_personacontacto) + count(id_persona) + count(id_contacto) + count(numero) + count(id_tipocontacto) + count(fechainicio) + count(fechafin) AS valores
FROM personacontacto
UNION ALL
SELECT 'personalmedico' AS tabla, count(*) AS filas, 4 AS columnas,
       count(id_personalmedico) + count(id_persona) + count(id_especialidad) + count(id_turno) AS valores
FROM personalmedico
UNION ALL
SELECT 'contratacion' AS tabla, count(*) AS filas, 5 AS columnas,
       count(id_contratacion) + count(id_personalmedico) + count(fechainicio) + count(salario) + count(fechafin) AS valores
FROM contratacion
UNION ALL
SELECT 'cita' AS tabla, count(*) AS filas, 6 AS columnas,
       count(id_cita) + count(id_persona) + count(id_medico) + count(estado) + count(fechahora) + count(registrado) AS valores
FROM cita
UNION ALL
SELECT 'detallecita' AS tabla, count(*) AS filas, 5 AS columnas,
       count(id_detallecita) + count(id_cita) + count(motivo) + count(id_metodopago) + count(pago) AS valores
FROM detallecita
UNION ALL
SELECT 'receta' AS tabla, count(*) AS filas, 5 AS columnas,
       count(id_receta) + count(id_detallecita) + count(id_medicamento) + count(cantidad) + count(dosis) AS valores
FROM receta
UNION ALL
SELECT 'hospitalizacion' AS tabla, count(*) AS filas, 7 AS columnas,
       count(id_hospitalizacion) + count(id_paciente) + count(id_habitacion) + count(id_medico) + count(fechaingreso) + count(fechaalta) + count(registrado) AS valores
FROM hospitalizacion
