"""Ordered rule evaluation and catalog lookups as column expressions.

The rule table and the hardware catalog are configuration: a handful of rows
that do not grow with the inventory. They are collected once (after checking
their size) and folded into column expressions, so classifying a server is a
projection with no shuffle and no join, and catalog lookups are literal map
lookups inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplan.config import DEFAULT_CATALOG, DEFAULT_RULES, MAX_CONFIG_ROWS


@dataclass(frozen=True)
class Rule:
    rule_id: int
    predicate: str
    target: str


@dataclass(frozen=True)
class CatalogEntry:
    target: str
    cores: float | None
    memory_gb: float | None


def _collect_config(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not configuration")
    return rows


def load_rules(rules_df: DataFrame | None) -> list[Rule]:
    """Rules in ascending id order; ids must be unique."""
    if rules_df is None:
        rules = [Rule(*r) for r in DEFAULT_RULES]
    else:
        rows = _collect_config(rules_df.select("rule_id", "predicate", "target"), "rule table")
        rules = [Rule(int(r.rule_id), r.predicate, r.target) for r in rows]
    ids = [r.rule_id for r in rules]
    if len(set(ids)) != len(ids):
        raise ValueError("rule ids must be unique")
    return sorted(rules, key=lambda r: r.rule_id)


def load_catalog(catalog_df: DataFrame | None) -> list[CatalogEntry]:
    """Catalog entries in table order; targets must be unique."""
    if catalog_df is None:
        entries = [CatalogEntry(*c) for c in DEFAULT_CATALOG]
    else:
        rows = _collect_config(catalog_df.select("target", "cores", "memory_gb"), "catalog")
        entries = [CatalogEntry(r.target, r.cores, r.memory_gb) for r in rows]
    targets = [e.target for e in entries]
    if len(set(targets)) != len(targets):
        raise ValueError("catalog targets must be unique")
    return entries


def rule_flag(rule: Rule) -> Column:
    """True when the rule's predicate is true; NULL (a missing operand) is false."""
    return F.coalesce(F.expr(rule.predicate).cast("boolean"), F.lit(False))


def flag_name(rule: Rule) -> str:
    return f"_rule_{rule.rule_id}"


def with_rule_flags(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add one boolean column per rule (named by ``flag_name``)."""
    return df.select("*", *[rule_flag(r).alias(flag_name(r)) for r in rules])


def rules_text(rules: list[Rule]) -> Column:
    """Matching rule ids ascending, joined by ', ', or '' when none match."""
    return F.concat_ws(", ", *[F.when(F.col(flag_name(r)), F.lit(str(r.rule_id))) for r in rules])


def rule_count(rules: list[Rule]) -> Column:
    return sum((F.col(flag_name(r)).cast("bigint") for r in rules), F.lit(0).cast("bigint"))


def winning_target(rules: list[Rule]) -> Column:
    """Target of the matching rule with the greatest id, or ''."""
    out = F.lit("")
    for r in rules:  # ascending, so the last wrapper is the highest id
        out = F.when(F.col(flag_name(r)), F.lit(r.target)).otherwise(out)
    return out


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rules`` (audit text), ``rule_count`` and ``target`` in one projection."""
    return with_rule_flags(df, rules).select(
        *[F.col(c) for c in df.columns],
        rules_text(rules).alias("rules"),
        rule_count(rules).alias("rule_count"),
        winning_target(rules).alias("target"),
    )


def catalog_value(catalog: list[CatalogEntry], field: str, target: Column | str = "target") -> Column:
    """Catalog capacity (``cores`` or ``memory_gb``) of a row's target; NULL if absent."""
    target = F.col(target) if isinstance(target, str) else target
    pairs = []
    for e in catalog:
        pairs += [F.lit(e.target), F.lit(getattr(e, field)).cast("double")]
    if not pairs:
        return F.lit(None).cast("double")
    return F.try_element_at(F.create_map(*pairs), target)


def pivot_column_name(target: str) -> str:
    """Column name for a target in cross-tabs: lower case, '-' as '_', '' as unassigned."""
    if target == "":
        return "unassigned"
    out = "".join(ch if ch.isalnum() else "_" for ch in target.lower())
    return out
