-- Those rows of a relation named payloads whose body is an object with a list of objects, or none.
WITH parsed AS (SELECT *, try_cast(body AS JSON) AS document FROM payloads)
SELECT *, coalesce(json_extract(document, '$.data[*]'), []) AS entries
FROM parsed
WHERE json_type(document) = 'OBJECT'
    AND coalesce(json_type(document, '$.data'), 'NULL') IN ('NULL', 'ARRAY')
    AND len([1 FOR entry IN entries IF json_type(entry) IS DISTINCT FROM 'OBJECT']) = 0
