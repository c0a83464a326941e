-- Active product models with their factory code.
SELECT DISTINCT trim(model_code) AS model_code, trim(model) AS model, model_type,
       substr(model_type, 1, 3) AS factory
FROM models
WHERE trim(status) = 'ACTIVE' AND model_type IS NOT NULL
  AND model_type NOT IN ('PACKING', 'SPECIAL') AND length(rtrim(model_type)) >= 3
