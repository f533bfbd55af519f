-- Activity rows of every activity catalog entry, joined on the home id in its path.
WITH entries AS (
  SELECT DISTINCT label, NULLIF(regexp_extract(path, 'YH-[0-9]{8}'), '') AS home_id,
         NULLIF(regexp_extract(model_key, 'YH-[0-9]{8}'), '') AS model_home_id
  FROM dataset_catalog WHERE kind = 'actividad'
)
SELECT DISTINCT e.label, e.home_id, a.seq, e.model_home_id
FROM entries e JOIN activity_events a ON a.home_id = e.home_id
