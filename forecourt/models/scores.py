"""Report model evaluation metrics on held-out data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from forecourt.sources.store import Store, Table

log = logging.getLogger(__name__)

MODEL_SCORES = Table(
    "model_scores",
    {
        "model": "string",
        "metric": "string",
        "held_out_rows": "bigint",
        "model_score": "double",
        "baseline_score": "double",
    },
)


def report_scores(
    store: Store,
    model_name: str,
    metric: str,
    test_df: DataFrame,
    score: Column,
    baseline: Column,
) -> None:
    """Compute model and baseline scores on ``test_df``, log them and append to ``model_scores``."""
    agg_exprs = [lit(model_name), lit(metric), count("*"), score, baseline]
    row = test_df.agg(*agg_exprs).first()
    log.info("%s: %s over %d held-out rows is %s; the baseline's is %s", *row)
    scores_df = store.spark.range(1, numPartitions=1).select(*map(lit, row))
    store.commit(add={MODEL_SCORES: scores_df.toDF(*MODEL_SCORES.schema)})


def mean_absolute_error(prediction_col: str, actual_col: str) -> Column:
    """Return an aggregate expression for the mean absolute error between two columns."""
    return avg(F.abs(col(prediction_col) - col(actual_col)))
