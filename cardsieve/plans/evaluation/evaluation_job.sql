WITH counts AS (FROM ${detector_counts}),
classes AS (
    SELECT detector, entry, hits, hits / greatest(hits + false_alarms, 1) AS precision_score,
        hits / greatest(hits + misses, 1) AS recall_score,
        2 * hits / greatest(2 * hits + false_alarms + misses, 1) AS f1_score, hits + misses AS support
    FROM (
        SELECT detector, '1' AS entry, tp AS hits, fp AS false_alarms, fn AS misses FROM counts
        UNION ALL SELECT detector, '0', tn, fn, fp FROM counts
    )
)
SELECT * EXCLUDE (hits) FROM classes
UNION ALL
SELECT detector, 'accuracy', NULL, NULL, sum(hits) / greatest(sum(support), 1), sum(support)::BIGINT
FROM classes GROUP BY detector
UNION ALL
SELECT detector, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY detector
UNION ALL
SELECT detector, 'weighted avg', sum(precision_score * support) / greatest(sum(support), 1),
    sum(recall_score * support) / greatest(sum(support), 1), sum(f1_score * support) / greatest(sum(support), 1),
    sum(support)::BIGINT
FROM classes GROUP BY detector
