"""What was known of a lead at any time: its fields' past values, and who owned it when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesops.operators.changes import parsed_value
from salesops.operators.quality import MILESTONE_ORDER

FIELDS = ["owner_id", "holdout_group", "lead_tier_c", "experiment_tag_c", "submarket_c", *MILESTONE_ORDER]


def lead_history(leads: DataFrame, changes: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Each lead's field values with the time from which and until which they held.

    The snapshot's value is known at the lead's last_modified_date, each valid change's at its
    changed_at. At equal times the snapshot counts, then the larger change_id. Values are text;
    the last period of a field is open (valid_to is null).
    """
    fields = fields or FIELDS
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    now = leads.select("id", F.col("last_modified_date").alias("at"), F.explode(cells).alias("c"),
                       F.lit((1 << 63) - 1).alias("change_id")).select("id", "c.field", "at", "change_id", "c.value")
    value = parsed_value(F.col("field"), F.col("new_value"))
    past = (changes.where(F.col("field").isin(fields)).withColumn("value", value)
            .where(F.col("new_value").isNull() | F.col("value").isNotNull())
            .join(leads.select(F.col("id").alias("lead_id")), "lead_id", "left_semi")
            .select(F.col("lead_id").alias("id"), "field", F.col("changed_at").alias("at"), "change_id", "value"))
    points = now.union(past).groupBy("id", "field", "at").agg(F.max(F.struct("change_id", "value")).alias("p"))
    order = Window.partitionBy("id", "field").orderBy("at")
    before = F.lag(F.struct("p.value")).over(order)
    starts = points.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("p.value")))
    return starts.select("id", "field", F.col("at").alias("valid_from"), F.lead("at").over(order).alias("valid_to"),
                         F.col("p.value").alias("value"))


def contact_ownership(tasks: DataFrame, leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Per rep: successful contacts with leads that they, others or nobody known owned at that moment.

    A lead's owners come as one row, so that contacts are joined once, on the lead alone, and
    adaptive execution can split a lead with very many contacts.
    """
    contacts = tasks.where(F.col("contact_flag") & F.col("owner_id").isNotNull() & F.col("activity_timestamp").isNotNull())
    owned = lead_history(leads, changes, ["owner_id"]).groupBy(F.col("id").alias("who_id")).agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "value"))).alias("owners"))
    then = F.filter("owners", lambda o: o["valid_from"] <= F.col("activity_timestamp"))
    rows = contacts.join(owned, "who_id").select("owner_id", F.try_element_at(then, F.lit(-1))["value"].alias("_owner"))
    same = F.col("_owner") == F.col("owner_id")
    return rows.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(same).alias("own"), F.count_if(~same).alias("others"),
        F.count_if(F.col("_owner").isNull()).alias("unknown"))


def first_delivery_curve(leads: DataFrame, as_of) -> DataFrame:
    """Share of each experiment arm's leads delivered by each day after creation (Kaplan-Meier).

    Leads still open at `as_of` count as at risk up to their present age and no longer.
    """
    day = F.lit(as_of.date())
    created = F.to_date("created_date")
    done = F.coalesce(F.col("first_delivery_date_c") <= day, F.lit(False))
    length = F.greatest(F.date_diff(F.when(done, F.col("first_delivery_date_c")).otherwise(day), created), F.lit(0))
    per_day = (leads.where(created <= day).groupBy("holdout_group", length.cast("long").alias("day"))
               .agg(F.count(F.lit(1)).alias("leads"), F.count_if(done).alias("delivered")))
    upward = Window.partitionBy("holdout_group").orderBy("day")
    at_risk = F.sum("leads").over(Window.partitionBy("holdout_group").orderBy(F.desc("day")))
    rows = per_day.withColumn("at_risk", at_risk).where("delivered > 0")
    open_share = 1 - F.col("delivered") / F.col("at_risk")
    all_done = F.max(F.col("delivered") == F.col("at_risk")).over(upward)
    product = F.exp(F.sum(F.when(open_share > 0, F.ln(open_share)).otherwise(0.0)).over(upward))
    return rows.select("holdout_group", "day", "at_risk", "delivered",
                       F.when(all_done, 1.0).otherwise(1 - product).alias("share_delivered"))
