"""Classify: apply the ordered placement rules to every server.

Each rule is a Spark SQL predicate over the server columns. Every rule is
tested against every row; ``rules`` lists the matching ids ascending and
``target`` is the target of the highest matching id. Evaluation is one
projection: no shuffle, no join, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.functions.text import STRIP_SEPARATOR_SQL, map_columns, string_columns
from fleetplan.operators.classify import Rule, apply_rules, flag_name, with_rule_flags


def classify(servers: DataFrame, rules: list[Rule]) -> DataFrame:
    """Assignments: every server row with ``rules`` and ``target``.

    Afterwards a trailing ', ' is removed from every text value, as the
    planners' sheet export did for the whole row.
    """
    assigned = apply_rules(servers, rules).drop("rule_count")
    return map_columns(assigned, string_columns(assigned), STRIP_SEPARATOR_SQL)


def rule_match_flags(servers: DataFrame, rules: list[Rule], key: list[str]) -> DataFrame:
    """One row per (server row, rule) with whether the rule matches."""
    flagged = with_rule_flags(servers, rules)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(flag_name(r)).alias("matched")) for r in rules])
    )
    return flagged.select(*key, pairs.alias("_m")).select(*key, "_m.rule_id", "_m.matched")


def rule_trace(servers: DataFrame, rules: list[Rule], key: list[str]) -> DataFrame:
    """Per server row: matching ids as audit text, their count and the target."""
    return apply_rules(servers.select(*key, "present_state_cores", "present_state_ram_gb", "consolidate"), rules)


def rule_hit_counts(assignments: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Per rule: rows it matches, rows where it decides the target, and the rest.

    Read from the ``rules`` audit text, so it audits any assignments table.
    The aggregation is combined map-side, so a rule matching most rows adds
    one row per task to the shuffle.
    """
    ids = F.split(F.col("rules"), ", ")
    hits = (
        assignments.filter(F.col("rules") != F.lit(""))
        .select(F.posexplode(ids).alias("_pos", "_id"), F.size(ids).alias("_n"))
        .groupBy(F.col("_id").cast("int").alias("rule_id"))
        .agg(
            F.count(F.lit(1)).alias("matched"),
            F.sum(F.when(F.col("_pos") == F.col("_n") - 1, 1).otherwise(0)).alias("decided"),
        )
    )
    out = rules_df.select("rule_id", "target").join(hits, "rule_id", "left")
    matched = F.coalesce(F.col("matched"), F.lit(0)).cast("bigint")
    decided = F.coalesce(F.col("decided"), F.lit(0)).cast("bigint")
    return out.select(
        "rule_id", "target", matched.alias("matched"), decided.alias("decided"),
        (matched - decided).alias("overridden"),
    )
