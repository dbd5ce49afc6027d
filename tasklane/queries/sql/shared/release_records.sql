-- The test split of every release. Age 1 is a language's newest revision in any split.
SELECT *, import_raw AS import_, '' AS test_setup,
    dense_rank() OVER (PARTITION BY config ORDER BY revision DESC) AS age
FROM dataset_releases
QUALIFY split = 'test'
