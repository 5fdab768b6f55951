WITH RECURSIVE nodes AS (
  SELECT ent_tipo, ent_entidad, min(ent_tipo_hom) AS successor, min(ent_id) AS ent_id
  FROM entities
  GROUP BY ALL
), walks AS (
  SELECT ent_tipo, ent_entidad, [ent_tipo] AS visited, successor, ent_id FROM nodes
  UNION ALL
  SELECT w.ent_tipo, w.ent_entidad, list_append(w.visited, w.successor), n.successor, n.ent_id
  FROM walks w
  LEFT JOIN nodes n ON n.ent_entidad = w.ent_entidad AND n.ent_tipo = w.successor
  WHERE w.successor NOTNULL AND NOT list_contains(w.visited, w.successor)
)
SELECT
  ent_tipo,
  ent_entidad,
  CASE WHEN visited ISNULL THEN 'cycle' WHEN w.ent_id ISNULL THEN 'dangling' ELSE 'resolved' END
    AS outcome,
  visited[-1] AS final_tipo,
  (len(visited) - 1)::INT AS hops,
  w.ent_id AS final_ent_id
FROM nodes LEFT JOIN (FROM walks WHERE successor ISNULL) w USING (ent_tipo, ent_entidad)
