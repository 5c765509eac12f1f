SELECT pc.id_personacontacto, pc.id_persona, p.nombre, p.apellidopaterno, pc.numero,
       k.nombre AS tipocontacto, pc.fechainicio, pc.fechafin
FROM personacontacto pc
JOIN persona p ON p.id_persona = pc.id_persona
JOIN catalogo k ON k.dominio = 'tipocontacto' AND k.codigo = pc.id_tipocontacto
WHERE pc.id_contacto IS NOT NULL
