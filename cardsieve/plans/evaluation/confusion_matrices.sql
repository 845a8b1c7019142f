SELECT detector, unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS predicted_label,
    unnest([tn, fp, fn, tp]) AS txn_count
FROM ${detector_counts}
