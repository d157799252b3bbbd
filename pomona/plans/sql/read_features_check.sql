-- Per run and extractor: rows, distinct paths, failure markers, vector length range.
SELECT run_id, extractor, count(*) AS rows, count(DISTINCT path) AS distinct_paths,
       count(*) FILTER (WHERE features IS NULL) AS null_vectors,
       count(*) FILTER (WHERE features IS NOT NULL AND len(features) > 0
                        AND len(list_filter(features, lambda x: x <> 0)) = 0) AS zero_vectors,
       count(*) FILTER (WHERE len(list_filter(features, lambda x: isnan(x))) > 0) AS nan_vectors,
       min(len(features))::INTEGER AS min_length, max(len(features))::INTEGER AS max_length
FROM image_features GROUP BY run_id, extractor
