"""DuckDB reference queries that compute the streaming jobs' expected output from the full input."""

from formlearn.plans.inputs_sql import CURRENT_LABELS
from formlearn.plans.scoring_sql import NEW_RESPONSE_PREDICTIONS

PREDICTION_PER_RESPONSE = f"SELECT DISTINCT * FROM ({NEW_RESPONSE_PREDICTIONS})"

LABEL_PER_RESPONSE = f"SELECT row_id, label, labelled_at FROM {CURRENT_LABELS}"

DAILY_ACCURACY = f"""
    SELECT submitted_day, count(*) AS n_scored, count(label) AS n_labelled,
        count(*) FILTER (label = prediction) AS n_correct,
        n_correct / nullif(n_labelled, 0) AS accuracy
    FROM (SELECT DISTINCT row_id, submitted_at::DATE AS submitted_day FROM new_responses)
    JOIN ({PREDICTION_PER_RESPONSE}) USING (row_id)
    LEFT JOIN {CURRENT_LABELS} USING (row_id)
    GROUP BY submitted_day"""
