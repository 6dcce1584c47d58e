-- Teaching extract: each hours row paired with every enrolment point found for its codes.
WITH th AS ({{teaching_hours}}), uep AS ({{unit_enrolment_points}})
SELECT uep.code_pia, th.*
FROM th JOIN uep
  ON th.code_objet_maquette = uep.code_objet AND th.code_formation = uep.code_formation
