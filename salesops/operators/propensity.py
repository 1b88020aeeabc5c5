"""First-delivery propensity: which open leads are likely to make a first delivery.

A lead is described by what is known of it on a given day: its age, tier, source and experiment
arm, the milestones it has reached and the call work on it so far. The model learns from leads
that were open `horizon_days` ago, described as of that day and labelled by whether they
delivered since; it then scores every lead that is open now, described the same way.

The tasks are read once and reduced to one row per lead, for all the days that leads are described on, before
they meet the leads; so a lead with very many tasks is added up map-side. These rows and the labelled
ones are checkpointed, so the many passes of the fit do not rescan the tasks; only the model's coefficients
reach the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesops.functions.dates import resolve_as_of, ts_literal, utc_date
from salesops.operators.ordered import number_within
from salesops.session import checkpoint_root


@dataclass(frozen=True)
class PropensityConfig:
    """Outcome window and fitting settings of the propensity model."""

    horizon_days: int = 45
    max_iter: int = 100
    reg_param: float = 0.01


MILESTONES = {"applied": "application_date_c", "bgc_started": "criminal_bgc_start_date_time_c",
              "bgc_passed": "criminal_bgc_passed_date_time_c", "oriented": "orientation_date_c",
              "activated": "activation_date_c"}
NUMERIC = ["age_days", "tier", "tier_missing", *MILESTONES, "tasks", "attempts", "contacts", "talk_minutes",
           "attempted", "days_since_task"]
CATEGORICAL = ["source", "arm"]


def _days_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end) / F.lit(86400.0)


def work_until(tasks: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """Per lead id, the call work on it until each of `moments`: a struct for each, named `until_<moment>`."""
    def until(moment: dt.datetime) -> Column:
        done = F.col("activity_timestamp") <= ts_literal(moment)
        return F.struct(
            F.count_if(done).alias("tasks"), F.count_if(done & F.col("call_attempt_flag")).alias("attempts"),
            F.count_if(done & F.col("contact_flag")).alias("contacts"), F.sum(F.when(done, F.col("call_minutes"))).alias("talk_minutes"),
            F.max(F.when(done, F.col("activity_timestamp"))).alias("last_task")).alias(_until(moment))

    checkpoint_root(tasks.sparkSession)
    rows = tasks.where(F.col("who_id").isNotNull() & (F.col("activity_timestamp") <= ts_literal(max(moments))))
    return rows.groupBy(F.col("who_id").alias("id")).agg(*map(until, moments)).checkpoint(eager=True)


def _until(moment: dt.datetime) -> str:
    return f"until_{moment:%Y%m%dT%H%M%S}"


def open_leads(leads: DataFrame, work: DataFrame, on: dt.datetime) -> DataFrame:
    """Every lead created by `on` and not delivered by that day, with its features as known then.

    `work` comes from `work_until`, with `on` among its moments.
    """
    now = ts_literal(on)
    work = work.select("id", f"{_until(on)}.*").withColumnRenamed("last_task", "_last_task")
    tier_digits = F.regexp_extract(F.coalesce(F.col("lead_tier_c"), F.lit("")), r"(\d+)", 1)
    tier = tier_digits.try_cast("double")
    delivered = F.col("first_delivery_date_c")
    rows = leads.where((F.col("created_date") <= now) & (delivered.isNull() | (delivered > utc_date(now))))
    joined = rows.join(work, "id", "left")
    counted = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("tasks", "attempts", "contacts", "talk_minutes")]
    age = _days_between(F.col("created_date"), now)
    return joined.select(
        "id", "submarket_c", "owner_id", "created_date", "first_delivery_date_c", age.alias("age_days"),
        F.coalesce(tier, F.lit(0.0)).alias("tier"), tier.isNull().cast("double").alias("tier_missing"),
        *[F.coalesce(F.col(c) <= now, F.lit(False)).cast("double").alias(n) for n, c in MILESTONES.items()],
        *counted, (F.coalesce(F.col("attempts"), F.lit(0)) > 0).cast("double").alias("attempted"),
        F.coalesce(_days_between(F.col("_last_task"), now), age).alias("days_since_task"),
        F.lower(F.trim(F.coalesce(F.col("lead_source"), F.lit("unknown")))).alias("source"),
        F.lower(F.trim(F.coalesce(F.col("holdout_group"), F.lit("unknown")))).alias("arm"))


def past_outcomes(leads: DataFrame, work: DataFrame, as_of: dt.datetime, config: PropensityConfig) -> DataFrame:
    """Leads that were open `horizon_days` before `as_of`, with `label` 1 if they have delivered since.

    Written once to the shared checkpoint folder, for the fit's many passes.
    """
    rows = open_leads(leads, work, as_of - dt.timedelta(days=config.horizon_days))
    label = F.coalesce(F.col("first_delivery_date_c") <= utc_date(ts_literal(as_of)), F.lit(False))
    checkpoint_root(leads.sparkSession)
    return rows.withColumn("label", label.cast("double")).checkpoint(eager=True)


def propensity_pipeline(config: PropensityConfig | None = None) -> Pipeline:
    """Index and one-hot the categorical features, assemble, fit a logistic regression."""
    config = config or PropensityConfig()
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                           outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=config.max_iter,
                               regParam=config.reg_param, standardization=True)
    return Pipeline(stages=[*indexers, onehot, assemble, model])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """`rows` with `fd_probability`, the model's chance of a first delivery within the horizon."""
    return model.transform(rows).withColumn("fd_probability", vector_to_array("probability")[1])


def _scores(leads: DataFrame, work: DataFrame, on: dt.datetime, config: PropensityConfig) -> DataFrame:
    """The leads open at `on`, scored by a model of what was known by then."""
    model = propensity_pipeline(config).fit(past_outcomes(leads, work, on, config))
    return score(model, open_leads(leads, work, on))


def open_lead_scores(leads: DataFrame, tasks: DataFrame, as_of=None,
                     config: PropensityConfig | None = None) -> DataFrame:
    """Every lead open at `as_of` with its first-delivery probability (not sorted; rank downstream)."""
    config, now = config or PropensityConfig(), resolve_as_of(as_of)
    work = work_until(tasks, [now, now - dt.timedelta(days=config.horizon_days)])
    return _scores(leads, work, now, config).select(
        "id", "submarket_c", "owner_id", "created_date", F.col("tasks").cast("long").alias("tasks"),
        F.col("contacts").cast("long").alias("contacts"), "fd_probability")


def market_calibration(leads: DataFrame, tasks: DataFrame, as_of=None, config: PropensityConfig | None = None) -> DataFrame:
    """Per market: deliveries predicted for the leads open `horizon_days` before `as_of`, and those that came.

    The model is the one of that earlier day: it learns from outcomes known by its end.
    """
    config, today = config or PropensityConfig(), resolve_as_of(as_of).date()
    then = dt.datetime.combine(today - dt.timedelta(days=config.horizon_days), dt.time.max)
    work = work_until(tasks, [then, then - dt.timedelta(days=config.horizon_days)])
    came = F.coalesce(F.col("first_delivery_date_c") <= F.lit(today), F.lit(False))
    return _scores(leads, work, then, config).groupBy("submarket_c").agg(
        F.count(F.lit(1)).alias("leads"), F.sum("fd_probability").alias("predicted"), F.count_if(came).alias("delivered"))


def rescored_leads(leads: DataFrame, tasks: DataFrame, as_of=None, config: PropensityConfig | None = None) -> DataFrame:
    """Leads open on the day of `as_of` and the day before, ranked by how far their score moved between the two.

    Each day's scores come from that day's model, and so from outcomes known by its end. The rank is given slice by
    slice of the ordered leads, not in one task.
    """
    config, today = config or PropensityConfig(), resolve_as_of(as_of).date()
    now = dt.datetime.combine(today, dt.time.max)
    before, horizon = now - dt.timedelta(days=1), dt.timedelta(days=config.horizon_days)
    work = work_until(tasks, [now, before, now - horizon, before - horizon])
    new = _scores(leads, work, now, config).select("id", "owner_id", F.col("fd_probability").alias("score"))
    old = _scores(leads, work, before, config).select("id", F.col("fd_probability").alias("score_before"))
    rows = new.join(old, "id").withColumn("change", F.col("score") - F.col("score_before")).withColumn("order", -F.abs("change"))
    return number_within(rows, [], ["order", "id"], "queue_rank").drop("order")


def holdout_auc(leads: DataFrame, tasks: DataFrame, as_of=None, config: PropensityConfig | None = None,
                holdout_share: float = 0.2, seed: int = 7) -> float:
    """Area under the ROC curve on a held-out share of the leads whose outcome is known."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    config = config or PropensityConfig()
    now = resolve_as_of(as_of)
    labelled = past_outcomes(leads, work_until(tasks, [now - dt.timedelta(days=config.horizon_days)]), now, config)
    held = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000)) < int(holdout_share * 1000)
    model = propensity_pipeline(config).fit(labelled.where(~held))
    scored = model.transform(labelled.where(held))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
