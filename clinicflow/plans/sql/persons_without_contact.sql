SELECT p.id_persona, p.nombre, p.apellidopaterno
FROM persona p LEFT JOIN personacontacto pc ON pc.id_persona = p.id_persona
WHERE pc.id_personacontacto IS NULL
