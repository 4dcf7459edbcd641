-- Each entry of each readable payload, with a map of those of its values that are numbers.
WITH unnested AS (
    SELECT
        * EXCLUDE (body, document, entries),
        (generate_subscripts(entries, 1) - 1)::INTEGER AS pos, unnest(entries) AS entry
    FROM $readable_payloads
)
SELECT *, map_from_entries([
    (field.key, try_cast(regexp_replace(field.value, '\s', '', 'g') AS DOUBLE))
    FOR field IN map_entries(json_transform(entry, '"MAP(VARCHAR, VARCHAR)"'))
    IF regexp_full_match(field.value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast(regexp_replace(field.value, '\s', '', 'g') AS DOUBLE))
]) AS numbers
FROM unnested
