SELECT p.id_persona, p.ci, (SELECT count(*) FROM persona q WHERE q.ci = p.ci) AS personas
FROM persona p WHERE p.ci IS NOT NULL AND (SELECT count(*) FROM persona q WHERE q.ci = p.ci) > 1
