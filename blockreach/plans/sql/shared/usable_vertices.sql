-- From shapes, with a unique id, parts and is_in_degrees: the vertices of the usable ones, as they are given.
usable AS (
    SELECT id, is_in_degrees, part_no, vertex_no, vertex[1] AS x, vertex[2] AS y
    FROM (SELECT *, generate_subscripts(part, 1) AS vertex_no, unnest(part) AS vertex
          FROM (SELECT id, is_in_degrees, generate_subscripts(parts, 1) AS part_no, unnest(parts) AS part
                FROM shapes
                WHERE list_min([coalesce(len(member), 0) FOR member IN parts]) > 0))
    QUALIFY bool_and((CASE WHEN is_in_degrees THEN x BETWEEN -84 AND -64 AND y BETWEEN -6 AND 16
                           ELSE x BETWEEN -500000 AND 2500000 AND y BETWEEN -500000 AND 2500000 END) IS TRUE)
            OVER (PARTITION BY id)
),
