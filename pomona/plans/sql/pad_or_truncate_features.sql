-- Every stored vector forced to 1280 values by zero padding or cutting.
SELECT path, run_id, extracted_at, len(features)::INTEGER AS original_length,
       CASE WHEN features IS NULL THEN NULL
            ELSE list_concat(features, list_transform(range(1280), lambda x: 0::FLOAT))[1:1280] END AS features
FROM image_features
