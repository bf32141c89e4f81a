WITH defined AS (
    SELECT l.dump_date, regexp_extract(h.line_text, '^CREATE TABLE public\.(.+) \($', 1) AS table_name,
           regexp_replace(l.line_text[5:], ',$', '') AS body, split_part(body, ' ', 1) AS column_name,
           body[length(column_name) + 2:] AS definition, l.line_id
    FROM (FROM dump_lines WHERE line_text LIKE '    %') l
    ASOF JOIN (FROM dump_lines WHERE line_text NOT LIKE '    %') h
        ON l.dump_date = h.dump_date AND l.line_id > h.line_id),
dumps AS (SELECT dump_date, lag(dump_date) OVER (ORDER BY dump_date) AS earlier FROM dump_lines GROUP BY dump_date),
compared AS (
    SELECT d.dump_date, table_name, column_name,
           arg_max(definition, line_id) FILTER (c.dump_date = d.earlier) AS old_definition,
           arg_max(definition, line_id) FILTER (c.dump_date = d.dump_date) AS new_definition
    FROM dumps d, defined c WHERE earlier IS NOT NULL AND table_name <> '' GROUP BY ALL)
SELECT dump_date, table_name, column_name,
       CASE WHEN old_definition IS NULL THEN 'added' WHEN new_definition IS NULL THEN 'dropped'
            ELSE 'redefined' END AS change_type,
       old_definition, new_definition
FROM compared WHERE old_definition IS DISTINCT FROM new_definition
