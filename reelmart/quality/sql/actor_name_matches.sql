-- DuckDB's edit distance counts bytes, so a wildcard stands in for the edited code point instead.
WITH names AS (
    SELECT upper(replace(trim(regexp_replace(actor_name, '[ \t\x{A0}]+', ' ', 'g'), ' '), 'ß', 'ss')) AS name,
           count(*) AS actors
    FROM actors WHERE name <> '' GROUP BY name),
patterns AS (
    SELECT name, actors, unnest([name[:i] || chr(9) || name[i + 1:], name[:i] || chr(9) || name[i + 2:]]) AS pattern
    FROM (SELECT *, unnest(range(length(name) + 1)) AS i FROM names))
SELECT name AS name_a, name AS name_b, 0 AS edit_distance, actors AS actors_a, actors AS actors_b
FROM names WHERE actors > 1
UNION
SELECT a.name, b.name, 1, a.actors, b.actors FROM patterns a JOIN patterns b USING (pattern) WHERE a.name < b.name
