-- Placements whose two enrolment flags disagree, NULL against a value included.
SELECT id, id_objet_maquette, temoin_inscription_administrative, temoin_inscription_administrative_active
FROM contexte
WHERE temoin_inscription_administrative IS DISTINCT FROM temoin_inscription_administrative_active
