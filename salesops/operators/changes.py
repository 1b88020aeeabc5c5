"""The lead change feed: typed parsing of each change and its merge into the lead snapshot.

A change names one lead column and carries the new value as text. It applies when its lead
exists and it is later than the snapshot's `last_modified_date`; for each lead and column the
applicable change with the latest `changed_at` wins, ties to the larger `change_id`. A value
that does not parse for the column's type voids its change, so the next one in order wins; a
null value clears the column.

Winners are picked with a max over (changed_at, change_id, value) per lead and column, which
Spark aggregates map-side, before the snapshot is joined: if a column's latest valid change is
stale, so are all earlier ones. The merge is two aggregations and two joins of at most one row
per lead and column, whatever the number of changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesops.functions.dates import ts_literal
from salesops.functions.parsing import parse_date, parse_timestamp
from salesops.sources.schemas import LEADS

# Columns a change may set, with their types; the key and last_modified_date are not editable.
EDITABLE = {f.name: f.dataType for f in LEADS.fields if f.name not in ("id", "last_modified_date")}


def parsed_value(field: Column, text: Column) -> Column:
    """`text` parsed for the type of the column named by `field`, as text again (dates as
    YYYY-MM-DD, timestamps as YYYY-MM-DD HH:MM:SS[.ffffff]); null if it does not parse."""
    dates = [n for n, t in EDITABLE.items() if isinstance(t, T.DateType)]
    stamps = [n for n, t in EDITABLE.items() if isinstance(t, T.TimestampNTZType)]
    texts = [n for n, t in EDITABLE.items() if isinstance(t, T.StringType)]
    return (F.when(field.isin(dates), parse_date(text).cast("string"))
             .when(field.isin(stamps), parse_timestamp(text).cast("string"))
             .when(field.isin(texts), text))


def classify(changes: DataFrame, leads: DataFrame) -> DataFrame:
    """Each change with `value` (parsed, as text) and `status`: unknown_lead, void, stale or
    usable, the first that holds. A change to a column leads do not have is void."""
    snapshot = leads.select(F.col("id").alias("_lead"), F.col("last_modified_date").alias("_lm"))
    joined = changes.join(snapshot, F.col("lead_id") == F.col("_lead"), "left")
    value = parsed_value(F.col("field"), F.col("new_value"))
    status = (F.when(F.col("_lead").isNull(), F.lit("unknown_lead"))
               .when(F.col("new_value").isNotNull() & value.isNull(), F.lit("void"))
               .when(F.col("changed_at") <= F.col("_lm"), F.lit("stale"))
               .otherwise(F.lit("usable")))
    return joined.withColumn("value", value).withColumn("status", status).drop("_lead", "_lm")


def valid_changes(changes: DataFrame) -> DataFrame:
    """The changes to a known column whose new value is null or parses, with `value`, the parsed one as text."""
    value = parsed_value(F.col("field"), F.col("new_value"))
    return (changes.where(F.col("field").isin(list(EDITABLE))).withColumn("value", value)
            .where(F.col("new_value").isNull() | F.col("value").isNotNull()))


def winning_changes(changes: DataFrame, leads: DataFrame) -> DataFrame:
    """Per lead and column: the valid change with the latest changed_at, ties to the larger
    change_id, if it is later than the snapshot: lead_id, field, changed_at, value."""
    best = valid_changes(changes).groupBy("lead_id", "field").agg(F.max(F.struct("changed_at", "change_id", "value")).alias("_w"))
    snapshot = leads.select(F.col("id").alias("lead_id"), F.col("last_modified_date").alias("_lm"))
    return (best.join(snapshot, "lead_id").where(F.col("_w.changed_at") > F.col("_lm"))
                .select("lead_id", "field", F.col("_w.changed_at").alias("changed_at"), F.col("_w.value").alias("value")))


def merge_winners(leads: DataFrame, winners: DataFrame) -> DataFrame:
    """The snapshot with each winning change applied, one row per lead, in the leads columns.

    `winners` holds at most one row per lead and field (see `winning_changes`).
    """
    per_lead = winners.groupBy("lead_id").pivot("field", list(EDITABLE)).agg(F.first(F.struct("changed_at", "value")))
    return merge_per_lead(leads, per_lead, "left")


def merge_per_lead(leads: DataFrame, per_lead: DataFrame, how: str) -> DataFrame:
    """`leads` with the changes of `per_lead`: lead_id, and for each editable column a struct with
    changed_at and value, or null where the column keeps its value. Changes no later than the lead's
    last_modified_date are in it already. `how` is the kind of join."""
    joined = leads.join(per_lead, leads["id"] == per_lead["lead_id"], how)
    out = []
    for f in LEADS.fields:
        name = f.name
        if name in EDITABLE:
            won = per_lead[name]
            later = won["changed_at"] > leads["last_modified_date"]
            out.append(F.when(later, won["value"].cast(f.dataType)).otherwise(leads[name]).alias(name))
        elif name == "last_modified_date":
            out.append(F.greatest(leads[name], *[per_lead[n]["changed_at"] for n in EDITABLE]).alias(name))
        else:
            out.append(leads[name])
    return joined.select(*out)


def loaded_by(changes: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """The changes that had arrived at `cutoff`; all of them without one."""
    return changes if cutoff is None else changes.where(F.col("loaded_at") <= ts_literal(cutoff))


def apply_changes(leads: DataFrame, changes: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """The current lead table: the snapshot with the change feed merged in.

    With a `cutoff`, only changes loaded at or before it count. Replayed changes make no difference.
    """
    changes = loaded_by(changes, cutoff)
    return merge_winners(leads, winning_changes(changes, leads))


def change_audit(changes: DataFrame, leads: DataFrame) -> DataFrame:
    """Per changed field: all changes and how many are usable, stale, void or for unknown leads."""
    classified = classify(changes, leads)
    counts = classified.groupBy("field").pivot("status", ["usable", "stale", "void", "unknown_lead"]).count()
    cols = ["usable", "stale", "void", "unknown_lead"]
    filled = counts.select("field", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    return filled.select("field", total.alias("changes"), *cols)
