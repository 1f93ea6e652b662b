SELECT DISTINCT id, collection FROM (
  SELECT perm_id AS id, NULL::VARCHAR AS collection FROM registry_objects
  UNION ALL SELECT path, NULL FROM registry_objects
  UNION ALL SELECT code, collection FROM registry_objects)
