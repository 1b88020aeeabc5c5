"""Scoring open leads by their chance of a first delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesops.operators import propensity
from salesops.plans import common

TASK_COLUMNS = ["who_id", "activity_timestamp", "call_attempt_flag", "contact_flag", "call_minutes"]


def lead_fd_propensity(spark: SparkSession, data_dir: str, as_of=None,
                       config: propensity.PropensityConfig | None = None) -> DataFrame:
    """Open leads with `fd_probability` from a model fitted on leads whose outcome is known."""
    return propensity.open_lead_scores(common.leads(spark, data_dir),
                                       common.tasks(spark, data_dir, TASK_COLUMNS), as_of, config)


def lead_fd_propensity_by_market(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per market: first deliveries predicted for leads open 45 days ago against those that came."""
    return propensity.market_calibration(common.leads(spark, data_dir), common.tasks(spark, data_dir, TASK_COLUMNS), as_of)


def lead_fd_propensity_auc(spark: SparkSession, data_dir: str, as_of=None) -> float:
    """Held-out area under the ROC curve of the propensity model on these tables."""
    return propensity.holdout_auc(common.leads(spark, data_dir),
                                  common.tasks(spark, data_dir, TASK_COLUMNS), as_of)


def lead_rescore_queue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Open leads in the order in which their score moved since the night before."""
    return propensity.rescored_leads(common.leads(spark, data_dir), common.tasks(spark, data_dir, TASK_COLUMNS), as_of)
