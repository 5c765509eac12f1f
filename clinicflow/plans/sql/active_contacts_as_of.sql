SELECT pc.id_personacontacto, pc.id_persona, pc.numero, k.nombre AS tipocontacto
FROM personacontacto pc LEFT JOIN catalogo k ON k.dominio = 'tipocontacto' AND k.codigo = pc.id_tipocontacto
WHERE pc.id_persona IS NOT NULL AND pc.id_contacto IS NOT NULL AND pc.fechainicio <= DATE '2026-06-30'
  AND (pc.fechafin IS NULL OR pc.fechafin >= DATE '2026-06-30')
