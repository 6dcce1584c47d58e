-- Current-period objects whose code exceeds 30 characters.
SELECT s.id, s.code, s.code_type_objet_formation, CAST(length(s.code) AS INTEGER) AS code_length
FROM ({{scope_current_period}}) s WHERE length(s.code) > 30
