-- Distinct catalog entries with the home id found in the path and in the model key.
SELECT DISTINCT kind, label, path,
       NULLIF(regexp_extract(path, 'YH-[0-9]{8}'), '') AS home_id,
       NULLIF(regexp_extract(model_key, 'YH-[0-9]{8}'), '') AS model_home_id,
       as_of
FROM dataset_catalog
