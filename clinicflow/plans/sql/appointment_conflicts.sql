WITH v AS (SELECT * FROM cita QUALIFY row_number() OVER (PARTITION BY id_cita ORDER BY registrado DESC) = 1),
c AS (SELECT *, CAST(fechahora AS DATE) AS dia FROM v WHERE lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) <> 'cancelada')
SELECT id_cita, 'medico_doble' AS problema FROM c QUALIFY count(*) OVER (PARTITION BY id_medico, fechahora) > 1
UNION ALL SELECT id_cita, 'paciente_doble' FROM c QUALIFY count(*) OVER (PARTITION BY id_persona, fechahora) > 1
UNION ALL SELECT id_cita, 'sin_contrato' FROM c WHERE NOT EXISTS (
  SELECT 1 FROM contratacion k WHERE k.id_personalmedico = c.id_medico AND c.dia >= k.fechainicio AND c.dia <= coalesce(k.fechafin, c.dia))
UNION ALL SELECT id_cita, 'ingresado' FROM c WHERE EXISTS (
  SELECT 1 FROM hospitalizacion h WHERE h.id_paciente = c.id_persona AND h.fechaingreso < c.dia AND (h.fechaalta IS NULL OR h.fechaalta > c.dia))
