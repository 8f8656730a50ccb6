"""DuckDB reference SQL for testing the training reports. Constants are named after their queries."""

STEPS = "(SELECT DISTINCT * FROM train_steps)"
MEAN_LOSS = (
    "CASE WHEN bool_and(isfinite(loss)) THEN avg(loss) FILTER (isfinite(loss)) END"
)

_SCORED = """(
    SELECT train_run_id, label, scores::DOUBLE[] AS scores,
        list_position(scores, list_max(scores)) - 1 AS predicted
    FROM (SELECT DISTINCT * FROM class_scores) JOIN digit_images USING (image_id)
    WHERE data_split = 'test' AND label BETWEEN 0 AND 9
        AND len(scores) = 10 AND len(list_filter(scores, lambda s: isfinite(s))) = 10
)"""

EPOCH_MEAN_LOSS = f"""
SELECT train_run_id, epoch, worker_rank, count(*) AS steps,
    count(*) FILTER (NOT isfinite(loss)) AS bad_steps, {MEAN_LOSS} AS mean_loss
FROM {STEPS} GROUP BY 1, 2, 3
"""

LOSS_PROGRESS_SAMPLES = f"""
SELECT train_run_id, epoch, step, ts,
    CASE WHEN abs(loss) < 1e15 THEN round(loss::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
        WHEN isfinite(loss) THEN loss END AS loss
FROM {STEPS} WHERE worker_rank = 0 AND step % 100 = 0
"""

TRAIN_STRAGGLER_WAIT = f"""
SELECT train_run_id, worker_rank, count(*) AS steps, sum(wait) AS wait_s,
    count(*) FILTER (wait = 0) AS slowest_steps
FROM (
    SELECT train_run_id, worker_rank, epoch(max(ts) OVER w - ts) AS wait
    FROM {STEPS} JOIN train_runs USING (train_run_id) WHERE world_size > 1
    WINDOW w AS (PARTITION BY train_run_id, epoch, step) QUALIFY count(*) OVER w = world_size
)
GROUP BY 1, 2
"""

RUN_TEST_ACCURACY = f"""
SELECT train_run_id, count(*) AS images, count(*) FILTER (predicted = label) AS correct,
    100 * correct / images AS test_acc
FROM {_SCORED} GROUP BY 1
"""

RUN_CONFUSION_MATRIX = f"""
SELECT train_run_id, label, predicted, count(*) AS cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY train_run_id, label) AS share
FROM {_SCORED} GROUP BY 1, 2, 3
"""

RUN_TEST_CROSS_ENTROPY = f"""
SELECT train_run_id, count(*) AS images, avg(loss) AS mean_loss, max(loss) AS max_loss
FROM (
    SELECT train_run_id, list_max(scores) - scores[label + 1]
        + ln(list_sum(list_transform(scores, lambda s: exp(s - list_max(scores))))) AS loss
    FROM {_SCORED}
)
GROUP BY 1
"""

TRAIN_RUN_RESULTS = f"""
SELECT train_run_id, world_size, epochs, epoch(finished_at - started_at) AS train_time_s,
    CASE WHEN train_time_s > 0 THEN train_rows * epochs / train_time_s END AS throughput_samples_s,
    test_acc
FROM train_runs LEFT JOIN ({RUN_TEST_ACCURACY}) USING (train_run_id) WHERE finished_at IS NOT NULL
"""

TRAIN_SCALING_SPEEDUP = """
WITH latest AS (
    SELECT train_run_id, experiment, epochs, batch_size, train_rows, world_size,
        epoch(finished_at - started_at) AS train_time_s
    FROM train_runs WHERE world_size >= 1 AND finished_at > started_at
    QUALIFY row_number() OVER (
        PARTITION BY experiment, epochs, batch_size, train_rows, world_size
        ORDER BY started_at DESC, train_run_id DESC
    ) = 1
)
SELECT run.*, base.train_time_s / run.train_time_s AS speedup,
    speedup / run.world_size AS efficiency
FROM latest run LEFT JOIN (SELECT * FROM latest WHERE world_size = 1) base
    USING (experiment, epochs, batch_size, train_rows)
"""
