"""Reconcile: merge the landed inventories into one clean server table.

    registry (kept) ─┐
                     ├─ full join on host ─ inventory ─┐
    hypervisor (kept)┘                                 ├─ patch merge ─ fallbacks ─ cleaning ─ servers
    survey (landed) ───────────────────────────────────┘

The survey is authoritative: its values win, and only its gaps are filled
from the inventory. Host names are compared exactly by default, as the
planners' sheets did; ``key_fn`` (for example ``host_key``) normalises every
source's host names before any de-duplication or join instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplan.config import (
    BARE_METAL_LABEL,
    DEDICATED_PURPOSE_WORDS,
    VIRTUAL_GUEST_LABEL,
    VIRTUAL_MODEL,
)
from fleetplan.functions.cpu import cpu_speed_mhz
from fleetplan.functions.text import blank_and_sentence_case, string_columns
from fleetplan.operators.dedupe import REPLAY_KEY
from fleetplan.operators.joins import (
    ONE_TASK_BYTES,
    estimated_bytes,
    full_join_unique_right,
    left_join_skewed_right,
    semi_join_keys,
)
from fleetplan.sources import landing
from fleetplan.sources.tables import LANDING_COLUMNS, Tables

KeyFn = Callable[[Column], Column] | None

# Hypervisor columns that clash with registry columns get this suffix.
CLASH_SUFFIX = "_dup"

# Gaps filled in order from other columns once the survey is patched.
FALLBACKS = {
    "present_state_cores": ["cpu", "num_cores"],
    "present_state_ram_gb": ["memory_gb", "ram_gb"],
    "environment": ["environment_dup"],
    "server_model": ["hardware_model_description"],
    "cpu_speed": ["survey_cpu_model"],
}


def _normalised(df: DataFrame, key: str, key_fn: KeyFn) -> DataFrame:
    return df if key_fn is None else df.withColumn(key, key_fn(F.col(key)))


def landed_registry(tables: Tables, key_fn: KeyFn = None) -> DataFrame:
    """Asset register rows with a reject reason (see ``landing.land_keyed_sheet``)."""
    landed = landing.land_keyed_sheet(tables.asset_registry)
    return _normalised(landed, "server_name", key_fn)


def kept_registry(tables: Tables, key_fn: KeyFn = None) -> DataFrame:
    """Kept asset register rows only, with the key test pushed to the scan."""
    return _normalised(landing.kept_keyed_sheet(tables.asset_registry), "server_name", key_fn)


def landed_prod_master(tables: Tables) -> DataFrame:
    return landing.land_keyed_sheet(tables.prod_master)


def kept_prod_master(tables: Tables) -> DataFrame:
    return landing.kept_keyed_sheet(tables.prod_master)


def landed_survey(tables: Tables, key_fn: KeyFn = None) -> DataFrame:
    return _normalised(landing.land_survey(tables.server_survey), "system_name", key_fn)


def hypervisor_union(tables: Tables, key_fn: KeyFn = None) -> DataFrame:
    union = landing.hypervisor_union(tables.hv_guests, tables.hv_hosts)
    return _normalised(union, "hostname", key_fn)


def landed_hypervisor(tables: Tables, key_fn: KeyFn = None) -> DataFrame:
    """Hypervisor rows with a reject reason; kept rows hold each host once."""
    return landing.land_hypervisor(hypervisor_union(tables, key_fn))


def _named_host_union(tables: Tables, key_fn: KeyFn = None) -> DataFrame:
    """Hypervisor rows with a host name; the NULL test reaches the scan."""
    named = F.col("hostname").isNotNull()
    union = landing.hypervisor_union(tables.hv_guests.filter(named), tables.hv_hosts.filter(named))
    return _normalised(union, "hostname", key_fn)


def kept_hypervisor(tables: Tables, key_fn: KeyFn = None) -> DataFrame:
    """Kept hypervisor rows only: rows with a NULL host are rejected and
    never counted, so they are dropped before the replay collapse."""
    return landing.kept_hypervisor(_named_host_union(tables, key_fn))


def label_hardware_abstraction(
    abstraction: Column | str = "hardware_abstraction", model: Column | str = "server_model"
) -> Column:
    """A blank (NULL or '') abstraction becomes a virtual guest or bare metal label."""
    abstraction = F.col(abstraction) if isinstance(abstraction, str) else abstraction
    model = F.col(model) if isinstance(model, str) else model
    blank = abstraction.isNull() | (abstraction == F.lit(""))
    label = F.when(F.lower(model) == F.lit(VIRTUAL_MODEL), F.lit(VIRTUAL_GUEST_LABEL)).otherwise(
        F.lit(BARE_METAL_LABEL)
    )
    return F.when(blank, label).otherwise(abstraction)


def build_inventory(
    registry_kept: DataFrame, hypervisor_kept: DataFrame, registry_names: DataFrame | None = None
) -> DataFrame:
    """Full join of registry and hypervisor rows on the host name.

    The hypervisor side holds each host once, so the join is rewritten as a
    left join plus the hypervisor hosts the registry lacks (see
    ``full_join_unique_right``); a registry placeholder that covers a large
    share of rows is spread over all tasks. ``hostname`` is the joined name in
    lower case. Clashing hypervisor columns get the ``_dup`` suffix.
    ``registry_names`` may give the kept registry names from a cheaper plan.
    """
    reg, hv = inventory_sides(registry_kept, hypervisor_kept)
    return as_inventory(full_join_unique_right(reg, hv, "server_name", "_hv_host", registry_names, REPLAY_KEY))


def inventory_sides(registry_kept: DataFrame, hypervisor_kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of the inventory join without landing columns, no column name in both."""
    reg = registry_kept.drop(*[c for c in LANDING_COLUMNS if c not in REPLAY_KEY], landing.REASON)
    hv = hypervisor_kept.drop(*LANDING_COLUMNS, landing.REASON, "sheet")
    clashes = {c: c + CLASH_SUFFIX for c in hv.columns if c in reg.columns and c != "hostname"}
    return reg, hv.withColumnsRenamed(clashes).withColumnRenamed("hostname", "_hv_host")


def as_inventory(joined: DataFrame) -> DataFrame:
    """Joined registry and hypervisor rows under one host name, with the hardware abstraction labelled."""
    hostname = F.lower(F.coalesce(F.col("server_name"), F.col("_hv_host")))
    rest = sorted(c for c in joined.columns if c not in ("server_name", "_hv_host", *REPLAY_KEY))
    out = joined.select(hostname.alias("hostname"), *rest)
    return out.withColumn("hardware_abstraction", label_hardware_abstraction())


def registry_names(tables: Tables, key_fn: KeyFn = None) -> DataFrame:
    """Names of kept registry rows, read without collapsing replays.

    Replays repeat rows exactly, so they never change the set of names; this
    plan scans two columns and skips the shuffle of whole rows.
    """
    raw = tables.asset_registry.select("server_name", "server_name_kind")
    names = raw.filter(landing.has_text_key("server_name", "server_name_kind"))
    return _normalised(names, "server_name", key_fn).select("server_name")


def inventory_names(tables: Tables, key_fn: KeyFn = None) -> DataFrame:
    """Host names the inventory holds (lower-cased), from cheaper plans than the inventory.

    The registry side skips collapsing replays; the hypervisor side
    counts the rows of each host.
    """
    hv = landing.hosts_listed_once(_named_host_union(tables, key_fn))
    return registry_names(tables, key_fn).select(F.lower("server_name").alias("hostname")).unionByName(
        hv.select(F.lower("hostname").alias("hostname"))
    )


def inventory(tables: Tables, key_fn: KeyFn = None) -> DataFrame:
    return build_inventory(
        kept_registry(tables, key_fn),
        kept_hypervisor(tables, key_fn),
        registry_names(tables, key_fn),
    )


def inventory_for_survey(tables: Tables, key_fn: KeyFn = None) -> DataFrame:
    """An inventory for joins with the survey: at least all rows of the hosts that it lists.

    The register may be far larger than the survey. Its rows of other hosts are
    then left out before they take part in the inventory join.
    """
    if estimated_bytes(tables.asset_registry) <= ONE_TASK_BYTES:
        return inventory(tables, key_fn)
    host = "_host"
    registry = kept_registry(tables, key_fn).withColumn(host, F.lower("server_name"))
    names = registry_names(tables, key_fn)
    surveyed = _normalised(tables.server_survey, "system_name", key_fn)
    known = semi_join_keys(registry, host, surveyed, "system_name", REPLAY_KEY, names.select(F.lower("server_name").alias(host)))
    return build_inventory(known.drop(host), kept_hypervisor(tables, key_fn), names)


def _prefixed_inventory(survey: DataFrame, inventory_df: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
    shared = [c for c in inventory_df.columns if c in survey.columns and c != key]
    renamed = inventory_df.select(
        *[F.col(c).alias("_inv_" + c) if c in shared or c == key else F.col(c) for c in inventory_df.columns]
    )
    return renamed, shared


def survey_inventory_pairs(
    survey: DataFrame, inventory_df: DataFrame, survey_key: str = "system_name", inv_key: str = "hostname"
) -> DataFrame:
    """Matched (survey row, inventory row) pairs; shared inventory columns get ``_inv_``."""
    inv, _ = _prefixed_inventory(survey, inventory_df, inv_key)
    return survey.join(inv, F.col(survey_key) == F.col("_inv_" + inv_key), "inner")


def patch_merge(
    survey: DataFrame,
    inventory_df: DataFrame,
    survey_key: str = "system_name",
    inv_key: str = "hostname",
    inventory_keys: DataFrame | None = None,
) -> DataFrame:
    """Survey rows patched from every inventory row with the same host name.

    Repeated inventory hosts fan out, an unmatched survey row stays alone,
    and unmatched inventory rows are dropped. For shared columns the survey
    value wins unless it is NULL ('' is a value); inventory-only columns are
    added. The inventory may hold hot placeholder hosts, so the join streams
    it (see ``left_join_skewed_right``).
    """
    inv, _ = _prefixed_inventory(survey, inventory_df, inv_key)
    return patched(left_join_skewed_right(survey, inv, survey_key, "_inv_" + inv_key, inventory_keys), survey.columns)


def patched(pairs: DataFrame, survey_columns: list[str]) -> DataFrame:
    """Survey rows joined to inventory rows (see ``survey_inventory_pairs``), the survey's gaps filled."""
    survey_part = [
        F.coalesce(F.col(c), F.col("_inv_" + c)).alias(c) if "_inv_" + c in pairs.columns else F.col(c)
        for c in survey_columns
    ]
    inventory_only = [c for c in pairs.columns if not c.startswith("_inv_") and c not in survey_columns]
    return pairs.select(*survey_part, *inventory_only)


def apply_fallbacks(df: DataFrame, fallbacks: dict[str, list[str]] | None = None) -> DataFrame:
    """Fill gaps from fallback columns in order, then read CPU speed as MHz."""
    fallbacks = FALLBACKS if fallbacks is None else fallbacks
    filled = {
        target: F.coalesce(F.col(target), *[F.col(s) for s in sources])
        for target, sources in fallbacks.items()
        if target in df.columns
    }
    if "cpu_speed" in filled:
        filled["cpu_speed"] = cpu_speed_mhz(filled["cpu_speed"])
    return df.withColumns(filled)


def consolidation_policy(purpose: Column | str = "server_purpose") -> Column:
    """'One' (dedicated machine) when the purpose names a dedicated word, else 'Many'."""
    purpose = F.col(purpose) if isinstance(purpose, str) else purpose
    dedicated = F.lit(False)
    for word in DEDICATED_PURPOSE_WORDS:
        dedicated = dedicated | purpose.contains(word)
    return F.when(dedicated, F.lit("One")).otherwise(F.lit("Many"))


def clean_text(df: DataFrame, keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """NULL text becomes '' and every text value gets sentence case.

    ``keep`` names text columns left as they are (the landing file path).
    """
    return blank_and_sentence_case(df, [c for c in string_columns(df) if c not in keep])


def with_policy(df: DataFrame) -> DataFrame:
    return df.withColumn("consolidate", consolidation_policy())


def build_servers(
    survey_landed: DataFrame, inventory_df: DataFrame, inventory_keys: DataFrame | None = None
) -> DataFrame:
    """The clean server table from landed survey rows and the inventory."""
    survey = survey_landed.drop(*LANDING_COLUMNS, landing.REASON)
    return clean_servers(patch_merge(survey, inventory_df, inventory_keys=inventory_keys))


def clean_servers(merged: DataFrame) -> DataFrame:
    """Patched survey rows with sizes filled, text cleaned and the consolidation policy set."""
    merged = apply_fallbacks(merged)
    rest = sorted(c for c in merged.columns if c != "system_name")
    ordered = merged.select("system_name", *rest)
    return with_policy(clean_text(ordered, keep=()))


def servers(tables: Tables, key_fn: KeyFn = None) -> DataFrame:
    return build_servers(
        landing.kept(landed_survey(tables, key_fn)), inventory_for_survey(tables, key_fn), inventory_names(tables, key_fn)
    )


def normalized_survey(survey_landed: DataFrame) -> DataFrame:
    """Landed survey rows with text cleaned and the consolidation policy set."""
    return with_policy(clean_text(landing.kept(survey_landed)))
