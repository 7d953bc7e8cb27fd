"""SQL queries for the train/validation/test split sizes. Assigning rows to splits is left to the jobs."""

SPLIT_SIZES = """
    WITH sizes AS (
        SELECT count(*) AS n, count(*) FILTER (target = 1) AS p,
            (n + 4) // 5 AS test_n, coalesce((2 * test_n * p + n) // nullif(2 * n, 0), 0) AS test_p,
            n - test_n AS rest_n, p - test_p AS rest_p, (rest_n + 3) // 4 AS val_n,
            coalesce((2 * val_n * rest_p + rest_n) // nullif(2 * rest_n, 0), 0) AS val_p
        FROM application_train)
    SELECT *, row_count - positives AS negatives, negatives / nullif(positives, 0) AS class_ratio, 37 AS features
    FROM (
        SELECT unnest(['all', 'test', 'validation', 'train']) AS split,
            unnest([n, test_n, val_n, rest_n - val_n]) AS row_count,
            unnest([p, test_p, val_p, rest_p - val_p]) AS positives
        FROM sizes)"""

SNAPSHOT_SIZES = f"""
    SELECT split, unnest(['json', 'csv']) AS file_format, row_count AS split_rows,
        least(row_count, if(split = 'train', 5000, 2000)) AS snapshot_rows,
        39 AS column_count, 0::BIGINT AS mismatched_rows
    FROM ({SPLIT_SIZES}) WHERE split <> 'all'"""
