"""Job entry points: one function per planning query, each ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed tables (``asset_registry``,
``prod_master``, ``hv_guests``, ``hv_hosts``, ``server_survey``,
``target_catalog`` and ``placement_rules``, one Parquet dataset each). Every
function returns a lazy DataFrame; nothing runs until it is written or
collected, and Spark plans each query as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.config import GENERATION_RATIOS
from fleetplan.functions import cpu
from fleetplan.functions.text import host_key
from fleetplan.operators.classify import load_catalog, load_rules
from fleetplan.operators.joins import semi_join_keys
from fleetplan.operators import binpack
from fleetplan.plans import audit, classify as classify_plan, reconcile, reports, run
from fleetplan.session import job_dir
from fleetplan.sources import landing, sink, upsert
from fleetplan.streaming import landing as stream, live_plan
from fleetplan.sources.tables import LANDING_COLUMNS, SCHEMAS, Tables, input_version

KEY = ["source_file", "source_row"]


def _cols(name: str) -> list[str]:
    return [part.split()[0] for part in SCHEMAS[name].split(", ")]


# ---------------------------------------------------------------- landing


def ingest_asset_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed asset register: replays collapsed, rows without a text key rejected."""
    return reconcile.kept_registry(Tables(spark, data_dir)).select(*_cols("asset_registry"))


def ingest_prod_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed production master list, validated like the register."""
    return reconcile.kept_prod_master(Tables(spark, data_dir)).select(*_cols("prod_master"))


def ingest_server_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed survey: replays collapsed, NaN sizes as NULL, nothing rejected."""
    return landing.kept(reconcile.landed_survey(Tables(spark, data_dir))).select(*_cols("server_survey"))


HYPERVISOR_COLUMNS = [
    "hostname", "sheet", "cpu", "memory_gb", "environment", "os", "esx_cluster", "parent_esx",
    "vcenter", "power_state", "comments", "server_model", "cpu_model", *LANDING_COLUMNS,
]


def ingest_hypervisor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypervisor table: guests and hosts stacked, each host name kept only if listed once."""
    return reconcile.kept_hypervisor(Tables(spark, data_dir)).select(*HYPERVISOR_COLUMNS)


def hypervisor_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest and host sheets stacked by column name, before de-duplication of hosts."""
    return reconcile.hypervisor_union(Tables(spark, data_dir)).select(
        "sheet", "source_file", "source_row", *[c for c in HYPERVISOR_COLUMNS[:13] if c != "sheet"]
    )


def ingest_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landing rows per table and reason."""
    t = Tables(spark, data_dir)
    return landing.quarantine_summary(
        asset_registry=reconcile.landed_registry(t),
        prod_master=reconcile.landed_prod_master(t),
        hypervisor=reconcile.landed_hypervisor(t),
    )


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed workbook: rows, replayed rows and how late the file arrived."""
    t = Tables(spark, data_dir)
    return landing.landed_file_audit(
        asset_registry=t.asset_registry, prod_master=t.prod_master, hv_guests=t.hv_guests,
        hv_hosts=t.hv_hosts, server_survey=t.server_survey,
    )


# ---------------------------------------------------------------- cleaning


def _registry_kept(spark, data_dir):
    return reconcile.kept_registry(Tables(spark, data_dir))


def hardware_abstraction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank hardware abstraction labelled as virtual guest or bare metal."""
    return _registry_kept(spark, data_dir).select(
        *KEY, "server_model", "hardware_abstraction",
        reconcile.label_hardware_abstraction().alias("label"),
    )


def cpu_speed_mhz(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU speed text of registry assets as whole MHz."""
    return _registry_kept(spark, data_dir).select(*KEY, "cpu_speed", cpu.cpu_speed_mhz("cpu_speed").alias("cpu_speed_mhz"))


def unreadable_cpu_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU speed spellings that cannot be read as MHz, with their row counts."""
    return audit.unreadable_speeds(cpu_speed_mhz(spark, data_dir))


def generation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core consolidation ratio from the hardware generation in the model name.

    The first keyword found wins; a model with neither keyword, or no model,
    keeps 1.0 (a NULL model makes every test NULL, which falls through).
    """
    model = F.lower(F.col("server_model"))
    ratio = F.lit(1.0)
    for word, value in reversed(GENERATION_RATIOS):
        ratio = F.when(model.contains(word), F.lit(value)).otherwise(ratio)
    return _registry_kept(spark, data_dir).select(*KEY, "server_model", ratio.alias("core_consolidation_ratio"))


SURVEY_TEXT_COLUMNS = [
    "system_name", "data_center", "app_tier", "server_purpose", "survey_server_model",
    "environment", "survey_cpu_model", "os", "comments", "migration_method",
]


def _normalized_survey(spark, data_dir):
    return reconcile.normalized_survey(reconcile.landed_survey(Tables(spark, data_dir)))


def survey_text_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey text with NULL as '' and every value in sentence case."""
    return _normalized_survey(spark, data_dir).select(*KEY, *SURVEY_TEXT_COLUMNS)


def consolidation_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedicated ('One') or shared ('Many') machine per surveyed server."""
    return _normalized_survey(spark, data_dir).select(*KEY, "server_purpose", "consolidate")


# ---------------------------------------------------------------- reconcile

INVENTORY_COLUMNS = [
    "hostname", "hardware_abstraction", "server_model", "environment", "environment_dup",
    "num_cores", "ram_gb", "cpu", "memory_gb", "hardware_model_description", "cpu_model",
    "cpu_speed", "specint", "server_model_dup", "os", "os_dup", "comments", "comments_dup",
]


def reconcile_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry and hypervisor full-joined into one inventory by host name."""
    return reconcile.inventory(Tables(spark, data_dir)).select(*INVENTORY_COLUMNS)


def inventory_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory host names that occur on more than one row."""
    return audit.inventory_duplicate_keys(reconcile.inventory(Tables(spark, data_dir)))


def hypervisor_dropped_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host names removed from the hypervisor table for being listed more than once."""
    return audit.hypervisor_dropped_hosts(reconcile.hypervisor_union(Tables(spark, data_dir)))


def _survey_kept(t: Tables, key_fn=None) -> DataFrame:
    return landing.kept(reconcile.landed_survey(t, key_fn))


def inventory_for_survey_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows whose host name is in the survey."""
    t = Tables(spark, data_dir)
    names = reconcile.registry_names(t).select(F.lower("server_name"))
    # Assets without a name of their own still differ in address and serial number.
    spread = ["ip_address", "server_serial_number"]
    return semi_join_keys(reconcile.inventory_for_survey(t), "hostname", _survey_kept(t), "system_name", spread, names).select(
        "hostname", "server_model", "environment", "num_cores", "ram_gb", "cpu", "memory_gb",
        "hardware_abstraction",
    )


def _survey_for_merge(t: Tables) -> DataFrame:
    return _survey_kept(t).drop("extracted_at", "loaded_at")


def _patched_survey(t: Tables) -> DataFrame:
    names = reconcile.inventory_names(t)
    return reconcile.patch_merge(_survey_for_merge(t), reconcile.inventory_for_survey(t), inventory_keys=names)


def survey_patch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows patched from matching inventory rows; the survey value wins."""
    t = Tables(spark, data_dir)
    merged = _patched_survey(t)
    return merged.select(
        "system_name", "source_file", "source_row", "environment", "os", "comments",
        "present_state_cores", "present_state_ram_gb", "cpu", "num_cores", "memory_gb", "ram_gb",
        "server_model", "hardware_model_description", "cpu_speed",
    )


def server_size_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server's size, environment and model from the first source that has it."""
    return audit.size_fallbacks(_patched_survey(Tables(spark, data_dir)))


def source_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey and inventory values that disagree for the same column."""
    t = Tables(spark, data_dir)
    pairs = reconcile.survey_inventory_pairs(_survey_for_merge(t), reconcile.inventory(t))
    return audit.source_value_conflicts(pairs)


SERVER_COLUMNS = [
    "system_name", "data_center", "app_tier", "server_purpose", "environment",
    "present_state_cores", "present_state_ram_gb", "server_model", "survey_server_model",
    "hardware_abstraction", "cpu_speed", "consolidate",
]


def reconcile_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean server table: survey patched from the inventory, filled and cleaned."""
    return reconcile.servers(Tables(spark, data_dir)).select(*SERVER_COLUMNS)


def reconcile_servers_normalized_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The server table with host names trimmed and lower-cased in every source first."""
    cols = [c for c in SERVER_COLUMNS if c not in ("survey_server_model", "hardware_abstraction")]
    return reconcile.servers(Tables(spark, data_dir), key_fn=host_key).select(*cols)


def prod_master_not_in_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production master hosts the survey does not list."""
    t = Tables(spark, data_dir)
    return audit.prod_master_not_in_survey(reconcile.kept_prod_master(t), _survey_kept(t))


def host_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey name: which sources list it and its inventory fan-out."""
    t = Tables(spark, data_dir)
    return audit.host_source_coverage(
        _survey_kept(t), reconcile.kept_registry(t), reconcile.kept_hypervisor(t), reconcile.kept_prod_master(t)
    )


def _host_names(t: Tables) -> DataFrame:
    return audit.host_names(
        reconcile.registry_names(t),
        t.prod_master.filter(landing.has_text_key("server_name", "server_name_kind")),
        t.hv_guests.select("hostname").union(t.hv_hosts.select("hostname")),
        t.server_survey,
    )


def host_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host names spelled differently that are one name once trimmed and lower-cased."""
    return audit.host_key_collisions(_host_names(Tables(spark, data_dir)))


def approx_distinct_hosts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct host names per source (within 5%)."""
    return audit.approx_distinct_hosts(_host_names(Tables(spark, data_dir)))


# ---------------------------------------------------------------- classify


def servers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full clean server table (all columns)."""
    return reconcile.servers(Tables(spark, data_dir))


def assignments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full assignments table: every server column plus ``rules`` and ``target``."""
    t = Tables(spark, data_dir)
    return classify_plan.classify(reconcile.servers(t), load_rules(t.placement_rules))


ASSIGNMENT_COLUMNS = [
    "system_name", "data_center", "app_tier", "server_purpose", "present_state_cores",
    "present_state_ram_gb", "consolidate", "rules", "target",
]


def classify_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every server with all matching rule ids and the winning target."""
    return assignments_table(spark, data_dir).select(*ASSIGNMENT_COLUMNS)


def _survey_servers(spark, data_dir):
    return _normalized_survey(spark, data_dir)


def rule_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each placement rule matches each surveyed server."""
    rules = load_rules(Tables(spark, data_dir).placement_rules)
    return classify_plan.rule_match_flags(_survey_servers(spark, data_dir), rules, KEY)


def assign_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target of the highest matching rule per surveyed server."""
    rules = load_rules(Tables(spark, data_dir).placement_rules)
    return classify_plan.rule_trace(_survey_servers(spark, data_dir), rules, KEY).select(*KEY, "target")


def rule_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matching rule id per surveyed server, as audit text."""
    rules = load_rules(Tables(spark, data_dir).placement_rules)
    return classify_plan.rule_trace(_survey_servers(spark, data_dir), rules, KEY).select(*KEY, "rules", "rule_count")


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: servers matched, servers decided and servers overridden."""
    return classify_plan.rule_hit_counts(
        assignments_table(spark, data_dir), Tables(spark, data_dir).placement_rules
    )


# ---------------------------------------------------------------- reports


def _catalog(spark, data_dir):
    return load_catalog(Tables(spark, data_dir).target_catalog)


def consolidation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servers, cores and machines per data center, tier, policy and target."""
    return reports.consolidation_report(assignments_table(spark, data_dir), _catalog(spark, data_dir))


def survey_only_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines per data center, tier, policy and target from the survey alone."""
    t = Tables(spark, data_dir)
    survey = _normalized_survey(spark, data_dir)
    assigned = classify_plan.classify(survey, load_rules(t.placement_rules))
    return reports.consolidation_report(assigned, load_catalog(t.target_catalog))


def machines_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines per hardware class with the groups, servers and cores behind them."""
    return reports.machines_by_target(consolidation_report(spark, data_dir))


def target_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_count(assignments_table(spark, data_dir))


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.group_summary(assignments_table(spark, data_dir))


def cores_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cores_by_group(assignments_table(spark, data_dir))


def total_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_cores(assignments_table(spark, data_dir))


def tier_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_by_target(assignments_table(spark, data_dir), _catalog(spark, data_dir))


def tier_purpose_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_purpose_by_target(assignments_table(spark, data_dir), _catalog(spark, data_dir))


def purpose_size_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purpose_size_by_target(assignments_table(spark, data_dir), _catalog(spark, data_dir))


def model_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_by_target(assignments_table(spark, data_dir), _catalog(spark, data_dir))


def model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_counts(servers_table(spark, data_dir))


def max_specint_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.max_specint_by_model(servers_table(spark, data_dir))


def distinct_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_configs(servers_table(spark, data_dir))


def distinct_cpu_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_cpu_speeds(servers_table(spark, data_dir))


def target_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hardware catalog as published: one machine's cores and memory per target."""
    return Tables(spark, data_dir).target_catalog.select("target", "cores", "memory_gb")


def rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered placement rules as published."""
    return Tables(spark, data_dir).placement_rules.select("rule_id", "predicate", "target")


def target_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_utilization(assignments_table(spark, data_dir), _catalog(spark, data_dir))


def servers_over_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.servers_over_capacity(assignments_table(spark, data_dir), _catalog(spark, data_dir))


def unmatched_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmatched_servers(assignments_table(spark, data_dir))


def consolidation_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.consolidation_headroom(assignments_table(spark, data_dir), _catalog(spark, data_dir))


def bin_packed_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-fit-decreasing machine counts per group next to the core-only bound."""
    return binpack.bin_packed_machines(assignments_table(spark, data_dir), _catalog(spark, data_dir))


def server_move_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every server with the new machine that it moves to."""
    return binpack.move_list(assignments_table(spark, data_dir), _catalog(spark, data_dir))


def approx_cores_quantiles_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_cores_quantiles_by_target(assignments_table(spark, data_dir))


def servers_compact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compact_view(assignments_table(spark, data_dir))


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.column_width_profile(assignments_table(spark, data_dir))


# ---------------------------------------------------------------- runs, sinks, streams


def publish_reports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the nine planning reports (under ``root``, if given); returns each report's row count.

    The assignments are written once to the shared folder and the reports
    are computed from that table, so the nine concurrent report jobs do not
    each rerun the reconcile and classify work. Columns that no report reads
    stay out of it, and so out of the joins before it.
    """
    t = Tables(spark, data_dir)
    root = root or job_dir(spark, "reports", data_dir)
    assignments = assignments_table(spark, data_dir).select(*run.REPORT_INPUT_COLUMNS)
    staged = sink.write_version(assignments, f"{root}/staging", "assignments", sink.new_version())
    return run.publish_reports(spark, spark.read.parquet(staged), t, root)


def capacity_planning_run(spark: SparkSession, data_dir: str, strict_cpu_speeds: bool = False) -> DataFrame:
    """The whole job, restartable; returns the consolidation report.

    A run over unchanged tables resumes where the last one stopped; any changed
    table, rules and catalog included, starts a run of its own. Unreadable CPU
    speeds become NULL, or stop the run before it starts if ``strict_cpu_speeds``.
    """
    if strict_cpu_speeds:
        audit.require_readable_speeds(unreadable_cpu_speeds(spark, data_dir))
    root = job_dir(spark, "capacity_planning_run", data_dir, input_version(spark, data_dir, *SCHEMAS))
    return run.capacity_planning_run(spark, data_dir, root)


REGISTRY_UPSERT_COLUMNS = [
    "server_name", "server_name_kind", "environment", "server_model", "num_cores", "ram_gb",
    "cpu_speed", "comments", "source_file", "source_row", "extracted_at", "loaded_at",
]


def registry_file_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry batches merged by (source_file, source_row) into a persistent table."""
    root = job_dir(spark, "registry_upsert", data_dir)
    incoming = Tables(spark, data_dir).asset_registry
    upsert.upsert_batches(spark, incoming, root, "loaded_at")
    return upsert.read_merged(spark, root, KEY, incoming.schema).select(*REGISTRY_UPSERT_COLUMNS)


def _stream_folder(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and file pattern of a table, which may be one file or a folder of files."""
    files = getattr(Tables(spark, data_dir), table).inputFiles()
    if files and not files[0].endswith(f"/{table}.parquet"):
        return f"{data_dir.rstrip('/')}/{table}.parquet", "*.parquet"
    return data_dir.rstrip("/"), f"{table}*.parquet"


def registry_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows landed by a stream; equals the batch landing job's kept rows.

    A stream never reads a file twice, so tables whose files were replaced are
    landed by a new stream.
    """
    folder, glob = _stream_folder(spark, data_dir, "asset_registry")
    rows = stream.read_sheet_stream(spark, folder, "asset_registry", glob)
    root = job_dir(spark, "registry_stream", data_dir, input_version(spark, data_dir, "asset_registry"))
    kept_path, _ = stream.run_registry_stream(spark, rows, root)
    return stream.read_sink(spark, kept_path, stream.REGISTRY_STREAM_SCHEMA)


def survey_stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows classified as they land, from the survey alone; new rules start a new stream."""
    folder, glob = _stream_folder(spark, data_dir, "server_survey")
    rows = stream.read_sheet_stream(spark, folder, "server_survey", glob)
    rules = load_rules(Tables(spark, data_dir).placement_rules)
    root = job_dir(spark, "survey_stream", data_dir, input_version(spark, data_dir, "server_survey", "placement_rules"))
    out = stream.run_survey_stream(spark, rows, rules, root)
    return stream.read_sink(spark, out, stream.SURVEY_STREAM_SCHEMA)


def live_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidation report, brought up to date with the sheet files that landed since the last call.

    New rules or another catalog start a new plan.
    """
    t = Tables(spark, data_dir)
    sheets = {}
    for name in live_plan.HOST_COLUMNS:
        folder, glob = _stream_folder(spark, data_dir, name)
        sheets[name] = stream.read_sheet_stream(spark, folder, name, glob)
    root = job_dir(spark, "live_plan", data_dir, input_version(spark, data_dir, "placement_rules", "target_catalog"))
    live_plan.run_live_plan(sheets, root, load_rules(t.placement_rules), load_catalog(t.target_catalog))
    return live_plan.read_plan(spark, root)


# ---------------------------------------------------------------- expected-result SQL
#
# DuckDB SQL over the same tables (registered as views under their names)
# that states what each query returns, written independently of the Spark
# plans above; the tests compare both. The placement rules are spelled out as
# they stand in the rule table.


def _sc(x: str) -> str:
    """Sentence case of a text expression, NULL as ''."""
    return f"(upper(left(coalesce({x}, ''), 1)) || lower(substr(coalesce({x}, ''), 2)))"


def _nan(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"(CASE WHEN suffix({x}, ', ') THEN left({x}, length({x}) - 2) ELSE {x} END)"


def _mhz(x: str) -> str:
    return (
        f"(CASE WHEN {x} = '2.40GHz' THEN 2400 WHEN {x} = '2.50GHz' THEN 2500 "
        f"WHEN {x} = '2.13GHz' THEN 2130 WHEN {x} = 'Intel(R) Xeon(R) CPU E7- 4870  @ 2.40GHz' THEN 2400 "
        f"WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*') "
        f"THEN TRY_CAST(regexp_extract({x}, '[+-]?[0-9]+', 0) AS BIGINT) END)"
    )


def _dedup(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY source_file, source_row) = 1)"


_HV_COLS = (
    "hostname, {cpu} AS cpu, {mem} AS memory_gb, environment, {os} AS os, esx_cluster, {parent} AS parent_esx, "
    "vcenter, {power} AS power_state, {comments} AS comments, {model} AS server_model, {cpu_model} AS cpu_model, "
    "source_file, source_row, extracted_at, loaded_at"
)

LANDING_CTES = f"""
registry AS (
  SELECT * REPLACE ({_nan('num_cores')} AS num_cores, {_nan('ram_gb')} AS ram_gb, {_nan('specint')} AS specint)
  FROM {_dedup('asset_registry')}
),
registry_kept AS (
  SELECT * FROM registry WHERE server_name IS NOT NULL AND server_name_kind IS NOT DISTINCT FROM 'text'
),
prod AS (SELECT * FROM {_dedup('prod_master')}),
prod_kept AS (
  SELECT * FROM prod WHERE server_name IS NOT NULL AND server_name_kind IS NOT DISTINCT FROM 'text'
),
survey AS (
  SELECT * REPLACE ({_nan('present_state_cores')} AS present_state_cores,
                    {_nan('present_state_ram_gb')} AS present_state_ram_gb,
                    {_nan('max_cpu_pct')} AS max_cpu_pct, {_nan('max_ram_used_gb')} AS max_ram_used_gb,
                    {_nan('present_state_storage_gb')} AS present_state_storage_gb)
  FROM {_dedup('server_survey')}
),
hv_union AS (
  SELECT 'guests' AS sheet, {_HV_COLS.format(cpu=_nan('cpu'), mem=_nan('memory_gb'), os='os', parent='parent_esx',
                                              power='power_state', comments='comments', model='NULL::VARCHAR',
                                              cpu_model='NULL::VARCHAR')}
  FROM {_dedup('hv_guests')}
  UNION ALL
  SELECT 'hosts' AS sheet, {_HV_COLS.format(cpu=_nan('cpu'), mem=_nan('memory_gb'), os='NULL::VARCHAR',
                                             parent='NULL::VARCHAR', power='NULL::VARCHAR', comments='NULL::VARCHAR',
                                             model='server_model', cpu_model='cpu_model')}
  FROM {_dedup('hv_hosts')}
),
hv_kept AS (
  SELECT * FROM hv_union
  WHERE hostname IN (SELECT hostname FROM hv_union WHERE hostname IS NOT NULL GROUP BY hostname HAVING count(*) = 1)
)"""

INVENTORY_CTES = LANDING_CTES + """,
inventory AS (
  SELECT lower(coalesce(r.server_name, h.hostname)) AS hostname,
         CASE WHEN r.hardware_abstraction IS NULL OR r.hardware_abstraction = ''
              THEN CASE WHEN lower(r.server_model) = 'vmware virtual platform' THEN 'Vmguest' ELSE 'Bare-metal' END
              ELSE r.hardware_abstraction END AS hardware_abstraction,
         r.server_model, r.environment, h.environment AS environment_dup, r.num_cores, r.ram_gb,
         h.cpu, h.memory_gb, r.hardware_model_description, r.cpu_model, r.cpu_speed, r.specint,
         h.server_model AS server_model_dup, r.os, h.os AS os_dup, r.comments, h.comments AS comments_dup,
         r.site, r.applications, r.server_name_kind, h.power_state, h.cpu_model AS cpu_model_dup
  FROM registry_kept r FULL OUTER JOIN hv_kept h ON r.server_name = h.hostname
),
merged AS (
  SELECT s.system_name, s.source_file, s.source_row, s.data_center, s.app_tier, s.server_purpose,
         s.present_state_cores, s.present_state_ram_gb, s.survey_server_model, s.survey_cpu_model,
         coalesce(s.environment, i.environment) AS environment, coalesce(s.os, i.os) AS os,
         coalesce(s.comments, i.comments) AS comments,
         i.hostname, i.hardware_abstraction, i.server_model, i.environment_dup, i.num_cores, i.ram_gb, i.cpu,
         i.memory_gb, i.hardware_model_description, i.cpu_speed, i.specint,
         i.site, i.applications, i.power_state, i.server_name_kind, i.server_model_dup, i.cpu_model_dup
  FROM survey s LEFT JOIN inventory i ON s.system_name = i.hostname
)"""

SERVERS_CTES = INVENTORY_CTES + f""",
servers_raw AS (
  SELECT {_sc('system_name')} AS system_name, {_sc('data_center')} AS data_center, {_sc('app_tier')} AS app_tier,
         {_sc('server_purpose')} AS server_purpose, {_sc('coalesce(environment, environment_dup)')} AS environment,
         coalesce(present_state_cores, cpu, num_cores) AS present_state_cores,
         coalesce(present_state_ram_gb, memory_gb, ram_gb) AS present_state_ram_gb,
         {_sc('coalesce(server_model, hardware_model_description)')} AS server_model,
         {_sc('survey_server_model')} AS survey_server_model,
         {_sc('hardware_abstraction')} AS hardware_abstraction,
         {_sc('hardware_model_description')} AS hardware_model_description,
         {_mhz('coalesce(cpu_speed, survey_cpu_model)')} AS cpu_speed, specint, memory_gb,
         {_sc('site')} AS site, {_sc('applications')} AS applications, {_sc('power_state')} AS power_state,
         {_sc('server_name_kind')} AS server_name_kind, {_sc('server_model_dup')} AS server_model_dup,
         {_sc('cpu_model_dup')} AS cpu_model_dup
  FROM merged
),
servers AS (
  SELECT *, CASE WHEN contains(server_purpose, 'Customer') OR contains(server_purpose, 'drm')
                 THEN 'One' ELSE 'Many' END AS consolidate
  FROM servers_raw
),
flagged AS (
  SELECT *,
    coalesce(present_state_ram_gb <= 768 AND present_state_cores <= 48, false) AS r0,
    coalesce(present_state_ram_gb > 768 AND present_state_ram_gb < 1536 AND present_state_cores <= 48, false) AS r1,
    coalesce(present_state_cores > 48 AND present_state_ram_gb <= 1536, false) AS r2,
    coalesce(present_state_ram_gb > 1536, false) AS r3,
    coalesce(consolidate = 'One', false) AS r4,
    coalesce(present_state_cores > 96, false) AS r5
  FROM servers
),
assignments AS (
  SELECT {_strip('system_name')} AS system_name, {_strip('data_center')} AS data_center,
         {_strip('app_tier')} AS app_tier, {_strip('server_purpose')} AS server_purpose,
         {_strip('survey_server_model')} AS survey_server_model,
         present_state_cores, present_state_ram_gb, consolidate,
         concat_ws(', ', CASE WHEN r0 THEN '0' END, CASE WHEN r1 THEN '1' END, CASE WHEN r2 THEN '2' END,
                         CASE WHEN r3 THEN '3' END, CASE WHEN r4 THEN '4' END, CASE WHEN r5 THEN '5' END) AS rules,
         CASE WHEN r5 THEN 'Oversize' WHEN r4 THEN 'DL580-10-high' WHEN r3 THEN 'DL580-10-high'
              WHEN r2 THEN 'DL580-10-low' WHEN r1 THEN 'DL360-10-high' WHEN r0 THEN 'DL360-10-low'
              ELSE '' END AS target
  FROM flagged
)"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body


INGEST_ASSET_REGISTRY_SQL = _with(LANDING_CTES, "SELECT * FROM registry_kept")
INGEST_PROD_MASTER_SQL = _with(LANDING_CTES, "SELECT * FROM prod_kept")
INGEST_SERVER_SURVEY_SQL = _with(LANDING_CTES, "SELECT * FROM survey")
INGEST_HYPERVISOR_INVENTORY_SQL = _with(LANDING_CTES, "SELECT * FROM hv_kept")
HYPERVISOR_UNION_SQL = _with(LANDING_CTES, "SELECT * EXCLUDE (extracted_at, loaded_at) FROM hv_union")
HYPERVISOR_DROPPED_HOSTS_SQL = _with(LANDING_CTES, """
SELECT hostname, count(*) AS listings, count(*) FILTER (WHERE sheet = 'guests') AS guest_rows,
       count(*) FILTER (WHERE sheet = 'hosts') AS host_rows
FROM hv_union WHERE hostname IS NOT NULL GROUP BY hostname HAVING count(*) > 1""")
INGEST_QUARANTINE_SUMMARY_SQL = _with(LANDING_CTES, """
SELECT table_name, reason, count(*) AS rows FROM (
  SELECT 'asset_registry' AS table_name,
         CASE WHEN server_name IS NULL THEN 'null_key' ELSE 'numeric_key' END AS reason
  FROM registry WHERE NOT (server_name IS NOT NULL AND server_name_kind IS NOT DISTINCT FROM 'text')
  UNION ALL
  SELECT 'prod_master', CASE WHEN server_name IS NULL THEN 'null_key' ELSE 'numeric_key' END
  FROM prod WHERE NOT (server_name IS NOT NULL AND server_name_kind IS NOT DISTINCT FROM 'text')
  UNION ALL
  SELECT 'hypervisor', CASE WHEN hostname IS NULL THEN 'null_key' ELSE 'ambiguous_host' END
  FROM hv_union WHERE hostname IS NULL OR hostname NOT IN (SELECT hostname FROM hv_kept)
) GROUP BY ALL""")
LANDED_FILE_AUDIT_SQL = """
WITH stacked AS (
  SELECT 'asset_registry' AS table_name, source_file, source_row, extracted_at, loaded_at FROM asset_registry
  UNION ALL SELECT 'prod_master', source_file, source_row, extracted_at, loaded_at FROM prod_master
  UNION ALL SELECT 'hv_guests', source_file, source_row, extracted_at, loaded_at FROM hv_guests
  UNION ALL SELECT 'hv_hosts', source_file, source_row, extracted_at, loaded_at FROM hv_hosts
  UNION ALL SELECT 'server_survey', source_file, source_row, extracted_at, loaded_at FROM server_survey
)
SELECT table_name, source_file, count(*) AS rows_landed, count(DISTINCT source_row) AS sheet_rows,
       count(*) - count(DISTINCT source_row) AS replayed_rows, min(extracted_at) AS extracted_at,
       min(loaded_at) AS loaded_at,
       (epoch_us(min(loaded_at)) - epoch_us(min(extracted_at))) / 3600000000.0 AS lag_hours
FROM stacked GROUP BY table_name, source_file"""
HARDWARE_ABSTRACTION_LABELS_SQL = _with(LANDING_CTES, """
SELECT source_file, source_row, server_model, hardware_abstraction,
       CASE WHEN hardware_abstraction IS NULL OR hardware_abstraction = ''
            THEN CASE WHEN lower(server_model) = 'vmware virtual platform' THEN 'Vmguest' ELSE 'Bare-metal' END
            ELSE hardware_abstraction END AS label
FROM registry_kept""")
CPU_SPEED_MHZ_SQL = _with(
    LANDING_CTES, f"SELECT source_file, source_row, cpu_speed, {_mhz('cpu_speed')} AS cpu_speed_mhz FROM registry_kept"
)
UNREADABLE_CPU_SPEEDS_SQL = _with(LANDING_CTES, f"""
SELECT cpu_speed, count(*) AS rows FROM registry_kept
WHERE cpu_speed IS NOT NULL AND {_mhz('cpu_speed')} IS NULL GROUP BY cpu_speed""")
GENERATION_RATIO_SQL = _with(LANDING_CTES, """
SELECT source_file, source_row, server_model,
       CASE WHEN contains(lower(server_model), 'g7') THEN 0.8::DOUBLE
            WHEN contains(lower(server_model), 'gen9') THEN 0.9::DOUBLE ELSE 1.0::DOUBLE END AS core_consolidation_ratio
FROM registry_kept""")
SURVEY_TEXT_NORMALIZATION_SQL = _with(LANDING_CTES, f"""
SELECT source_file, source_row, {_sc('system_name')} AS system_name, {_sc('data_center')} AS data_center,
       {_sc('app_tier')} AS app_tier, {_sc('server_purpose')} AS server_purpose,
       {_sc('survey_server_model')} AS survey_server_model, {_sc('environment')} AS environment,
       {_sc('survey_cpu_model')} AS survey_cpu_model, {_sc('os')} AS os, {_sc('comments')} AS comments,
       {_sc('migration_method')} AS migration_method
FROM survey""")
CONSOLIDATION_POLICY_SQL = _with(LANDING_CTES, f"""
SELECT source_file, source_row, {_sc('server_purpose')} AS server_purpose,
       CASE WHEN contains({_sc('server_purpose')}, 'Customer') OR contains({_sc('server_purpose')}, 'drm')
            THEN 'One' ELSE 'Many' END AS consolidate
FROM survey""")
RECONCILE_INVENTORY_SQL = _with(INVENTORY_CTES, "SELECT * FROM inventory")
INVENTORY_DUPLICATE_KEYS_SQL = _with(INVENTORY_CTES, """
SELECT hostname, count(*) AS rows, count(*) - 1 AS extra_rows FROM inventory
WHERE hostname IS NOT NULL GROUP BY hostname HAVING count(*) > 1""")
INVENTORY_FOR_SURVEY_HOSTS_SQL = _with(INVENTORY_CTES, """
SELECT hostname, server_model, environment, num_cores, ram_gb, cpu, memory_gb, hardware_abstraction
FROM inventory WHERE hostname IN (SELECT system_name FROM survey)""")
SURVEY_PATCH_MERGE_SQL = _with(INVENTORY_CTES, """
SELECT system_name, source_file, source_row, environment, os, comments, present_state_cores,
       present_state_ram_gb, cpu, num_cores, memory_gb, ram_gb, server_model, hardware_model_description, cpu_speed
FROM merged""")
SERVER_SIZE_FALLBACKS_SQL = _with(INVENTORY_CTES, """
SELECT system_name, source_file, source_row,
       coalesce(present_state_cores, cpu, num_cores) AS present_state_cores,
       CASE WHEN present_state_cores IS NOT NULL THEN 'survey' WHEN cpu IS NOT NULL THEN 'hypervisor'
            WHEN num_cores IS NOT NULL THEN 'registry' END AS cores_source,
       coalesce(present_state_ram_gb, memory_gb, ram_gb) AS present_state_ram_gb,
       CASE WHEN present_state_ram_gb IS NOT NULL THEN 'survey' WHEN memory_gb IS NOT NULL THEN 'hypervisor'
            WHEN ram_gb IS NOT NULL THEN 'registry' END AS ram_source,
       coalesce(environment, environment_dup) AS environment,
       coalesce(server_model, hardware_model_description) AS server_model
FROM merged""")
SOURCE_VALUE_CONFLICTS_SQL = _with(INVENTORY_CTES, """,
pairs AS (
  SELECT s.system_name, s.source_file, s.source_row, s.environment AS s_env, i.environment AS i_env,
         s.os AS s_os, i.os AS i_os, s.comments AS s_com, i.comments AS i_com
  FROM survey s JOIN inventory i ON s.system_name = i.hostname
)
SELECT system_name, source_file, source_row, column_name, survey_value, inventory_value FROM (
  SELECT system_name, source_file, source_row, 'environment' AS column_name, s_env AS survey_value, i_env AS inventory_value FROM pairs
  UNION ALL SELECT system_name, source_file, source_row, 'os', s_os, i_os FROM pairs
  UNION ALL SELECT system_name, source_file, source_row, 'comments', s_com, i_com FROM pairs
) WHERE survey_value <> '' AND inventory_value <> ''
    AND lower(trim(survey_value)) <> lower(trim(inventory_value))""")
PROD_MASTER_NOT_IN_SURVEY_SQL = _with(LANDING_CTES, """
SELECT lower(trim(server_name)) AS host_key, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(environment) FILTER (WHERE environment IS NOT NULL))), []) AS environments
FROM prod_kept
WHERE lower(trim(server_name)) NOT IN (SELECT lower(trim(system_name)) FROM survey)
GROUP BY 1""")
HOST_KEY_COLLISIONS_SQL = _with(LANDING_CTES, """,
names AS (
  SELECT 'registry' AS source, server_name AS name FROM registry_kept
  UNION ALL SELECT 'prod_master', server_name FROM prod_kept
  UNION ALL SELECT 'hypervisor', hostname FROM hv_union WHERE hostname IS NOT NULL
  UNION ALL SELECT 'survey', system_name FROM survey
)
SELECT lower(trim(name)) AS host_key, count(DISTINCT name) AS spellings,
       list_sort(list_distinct(list(name))) AS spelling_list, list_sort(list_distinct(list(source))) AS sources
FROM names GROUP BY 1 HAVING count(DISTINCT name) >= 2""")
HOST_SOURCE_COVERAGE_SQL = _with(INVENTORY_CTES, """
SELECT s.system_name, count(*) AS survey_rows,
       s.system_name IN (SELECT lower(server_name) FROM registry_kept) AS in_registry,
       s.system_name IN (SELECT lower(hostname) FROM hv_kept) AS in_hypervisor,
       s.system_name IN (SELECT lower(server_name) FROM prod_kept) AS in_prod_master,
       (SELECT count(*) FROM inventory i WHERE i.hostname = s.system_name) AS inventory_rows
FROM survey s GROUP BY s.system_name""")
RECONCILE_SERVERS_SQL = _with(SERVERS_CTES, """
SELECT system_name, data_center, app_tier, server_purpose, environment, present_state_cores,
       present_state_ram_gb, server_model, survey_server_model, hardware_abstraction, cpu_speed, consolidate
FROM servers""")
CLASSIFY_SERVERS_SQL = _with(SERVERS_CTES, """
SELECT system_name, data_center, app_tier, server_purpose, present_state_cores, present_state_ram_gb,
       consolidate, rules, target FROM assignments""")
CONSOLIDATION_REPORT_SQL = _with(SERVERS_CTES, """,
g AS (
  SELECT data_center, app_tier, consolidate, target, count(*) AS count,
         sum(coalesce(present_state_cores, 0)) AS present_state_cores
  FROM assignments GROUP BY ALL
)
SELECT g.*, CASE WHEN consolidate = 'Many' THEN CAST(ceil(g.present_state_cores / c.cores) AS BIGINT)
                 ELSE g.count END AS consolidated_count
FROM g LEFT JOIN target_catalog c ON g.target = c.target""")
MACHINES_BY_TARGET_SQL = CONSOLIDATION_REPORT_SQL.replace(
    "SELECT g.*, CASE",
    "SELECT target, count(*) AS groups, sum(count) AS servers, sum(present_state_cores) AS cores,\n"
    "       sum(consolidated_count) AS machines FROM (SELECT g.*, CASE",
    1,
) + ") report_rows GROUP BY target\n"
TARGET_COUNT_SQL = _with(SERVERS_CTES, """
SELECT target, false AS is_total, count(*) AS servers FROM assignments GROUP BY target
UNION ALL SELECT NULL, true, count(*) FROM assignments HAVING count(*) > 0""")
GROUP_SUMMARY_SQL = _with(SERVERS_CTES, """
SELECT data_center, app_tier, consolidate, target, false AS is_total, count(*) AS count,
       sum(coalesce(present_state_cores, 0)) AS present_state_cores FROM assignments GROUP BY ALL
UNION ALL
SELECT NULL, NULL, NULL, NULL, true, count(*), sum(coalesce(present_state_cores, 0))
FROM assignments HAVING count(*) > 0""")
CORES_BY_GROUP_SQL = _with(SERVERS_CTES, """
SELECT data_center, app_tier, target, sum(coalesce(present_state_cores, 0)) AS present_state_cores
FROM assignments GROUP BY ALL""")
TOTAL_CORES_SQL = _with(SERVERS_CTES, """
SELECT coalesce(sum(coalesce(present_state_cores, 0)), 0) AS total_cores, count(*) AS servers FROM assignments""")


def _crosstab_sql(keys: list[str], where: str = "true") -> str:
    cells = ", ".join(
        f"CAST(sum(CASE WHEN target = '{t}' THEN 1 END) AS BIGINT) AS {n}"
        for t, n in [("DL360-10-low", "dl360_10_low"), ("DL360-10-high", "dl360_10_high"),
                     ("DL580-10-low", "dl580_10_low"), ("DL580-10-high", "dl580_10_high"),
                     ("Oversize", "oversize"), ("", "unassigned")]
    )
    k = ", ".join(keys)
    nulls = ", ".join("NULL" for _ in keys)
    return _with(SERVERS_CTES, f"""
SELECT {k}, false AS is_total, {cells}, count(*) AS total FROM assignments WHERE {where} GROUP BY {k}
UNION ALL
SELECT {nulls}, true, {cells}, count(*) FROM assignments WHERE {where} HAVING count(*) > 0""")


TIER_BY_TARGET_SQL = _crosstab_sql(["app_tier"])
TIER_PURPOSE_BY_TARGET_SQL = _crosstab_sql(["app_tier", "server_purpose"])
PURPOSE_SIZE_BY_TARGET_SQL = _crosstab_sql(
    ["server_purpose", "present_state_cores", "present_state_ram_gb"],
    "present_state_cores IS NOT NULL AND present_state_ram_gb IS NOT NULL",
)
MODEL_BY_TARGET_SQL = _crosstab_sql(["survey_server_model"])
MAX_SPECINT_BY_MODEL_SQL = _with(SERVERS_CTES, "SELECT server_model, max(specint) AS max_specint FROM servers GROUP BY 1")
DISTINCT_CONFIGS_SQL = _with(SERVERS_CTES, "SELECT server_model, cpu_speed, count(*) AS servers FROM servers GROUP BY ALL")
DISTINCT_CPU_SPEEDS_SQL = _with(SERVERS_CTES, "SELECT cpu_speed, count(*) AS servers FROM servers GROUP BY 1")
MODEL_COUNTS_SQL = _with(SERVERS_CTES, """
SELECT server_model, false AS is_total, count(system_name) AS servers FROM servers GROUP BY 1
UNION ALL SELECT NULL, true, count(system_name) FROM servers HAVING count(*) > 0""")
TARGET_CATALOG_REPORT_SQL = "SELECT target, cores, memory_gb FROM target_catalog"
RULES_REPORT_SQL = "SELECT rule_id, predicate, target FROM placement_rules"
TARGET_UTILIZATION_SQL = _with(SERVERS_CTES, """
SELECT a.system_name, a.target, a.present_state_cores, a.present_state_ram_gb,
       a.present_state_cores / c.cores AS pct_cores, a.present_state_ram_gb / c.memory_gb AS pct_memory
FROM assignments a LEFT JOIN target_catalog c ON a.target = c.target""")
SERVERS_OVER_CAPACITY_SQL = _with(SERVERS_CTES, """
SELECT * FROM (
  SELECT a.system_name, a.target, a.present_state_cores, a.present_state_ram_gb,
         coalesce(a.present_state_cores > c.cores, false) AS cores_over,
         coalesce(a.present_state_ram_gb > c.memory_gb, false) AS memory_over
  FROM assignments a LEFT JOIN target_catalog c ON a.target = c.target WHERE a.target <> ''
) WHERE cores_over OR memory_over""")
UNMATCHED_SERVERS_SQL = _with(SERVERS_CTES, """
SELECT system_name, data_center, app_tier, consolidate, present_state_cores, present_state_ram_gb,
       CASE WHEN present_state_cores IS NULL OR present_state_ram_gb IS NULL THEN 'missing_size'
            ELSE 'rule_gap' END AS reason
FROM assignments WHERE target = ''""")
RULE_HIT_COUNTS_SQL = _with(SERVERS_CTES, """,
ids AS (
  SELECT CAST(u.id AS INTEGER) AS rule_id, u.pos = len(string_split(rules, ', ')) AS last
  FROM assignments, LATERAL (SELECT unnest(string_split(rules, ', ')) AS id,
                                    generate_subscripts(string_split(rules, ', '), 1) AS pos) u
  WHERE rules <> ''
)
SELECT r.rule_id, r.target, count(ids.rule_id) AS matched, count(*) FILTER (WHERE ids.last) AS decided,
       count(ids.rule_id) - count(*) FILTER (WHERE ids.last) AS overridden
FROM placement_rules r LEFT JOIN ids ON r.rule_id = ids.rule_id GROUP BY r.rule_id, r.target""")
SURVEY_ONLY_PLAN_SQL = _with(LANDING_CTES, f""",
s AS (
  SELECT {_sc('data_center')} AS data_center, {_sc('app_tier')} AS app_tier, present_state_cores,
         present_state_ram_gb, CASE WHEN contains({_sc('server_purpose')}, 'Customer')
                                      OR contains({_sc('server_purpose')}, 'drm') THEN 'One' ELSE 'Many' END AS consolidate
  FROM survey
),
a AS (
  SELECT {_strip('data_center')} AS data_center, {_strip('app_tier')} AS app_tier, consolidate, present_state_cores,
    CASE WHEN coalesce(present_state_cores > 96, false) THEN 'Oversize'
         WHEN consolidate = 'One' THEN 'DL580-10-high'
         WHEN coalesce(present_state_ram_gb > 1536, false) THEN 'DL580-10-high'
         WHEN coalesce(present_state_cores > 48 AND present_state_ram_gb <= 1536, false) THEN 'DL580-10-low'
         WHEN coalesce(present_state_ram_gb > 768 AND present_state_ram_gb < 1536 AND present_state_cores <= 48, false)
              THEN 'DL360-10-high'
         WHEN coalesce(present_state_ram_gb <= 768 AND present_state_cores <= 48, false) THEN 'DL360-10-low'
         ELSE '' END AS target
  FROM s
),
g AS (
  SELECT data_center, app_tier, consolidate, target, count(*) AS count,
         sum(coalesce(present_state_cores, 0)) AS present_state_cores FROM a GROUP BY ALL
)
SELECT g.*, CASE WHEN consolidate = 'Many' THEN CAST(ceil(g.present_state_cores / c.cores) AS BIGINT)
                 ELSE g.count END AS consolidated_count
FROM g LEFT JOIN target_catalog c ON g.target = c.target""")

RULE_FLAG_CTES = LANDING_CTES + f""",
survey_servers AS (
  SELECT source_file, source_row, {_sc('system_name')} AS system_name, present_state_cores, present_state_ram_gb,
         CASE WHEN contains({_sc('server_purpose')}, 'Customer') OR contains({_sc('server_purpose')}, 'drm')
              THEN 'One' ELSE 'Many' END AS consolidate
  FROM survey
),
survey_flags AS (
  SELECT *,
    coalesce(present_state_ram_gb <= 768 AND present_state_cores <= 48, false) AS r0,
    coalesce(present_state_ram_gb > 768 AND present_state_ram_gb < 1536 AND present_state_cores <= 48, false) AS r1,
    coalesce(present_state_cores > 48 AND present_state_ram_gb <= 1536, false) AS r2,
    coalesce(present_state_ram_gb > 1536, false) AS r3,
    coalesce(consolidate = 'One', false) AS r4,
    coalesce(present_state_cores > 96, false) AS r5
  FROM survey_servers
),
survey_trace AS (
  SELECT source_file, source_row, system_name, consolidate,
         concat_ws(', ', CASE WHEN r0 THEN '0' END, CASE WHEN r1 THEN '1' END, CASE WHEN r2 THEN '2' END,
                         CASE WHEN r3 THEN '3' END, CASE WHEN r4 THEN '4' END, CASE WHEN r5 THEN '5' END) AS rules,
         CAST(r0 AS BIGINT) + CAST(r1 AS BIGINT) + CAST(r2 AS BIGINT) + CAST(r3 AS BIGINT)
           + CAST(r4 AS BIGINT) + CAST(r5 AS BIGINT) AS rule_count,
         CASE WHEN r5 THEN 'Oversize' WHEN r4 THEN 'DL580-10-high' WHEN r3 THEN 'DL580-10-high'
              WHEN r2 THEN 'DL580-10-low' WHEN r1 THEN 'DL360-10-high' WHEN r0 THEN 'DL360-10-low'
              ELSE '' END AS target
  FROM survey_flags
)"""

RULE_MATCH_FLAGS_SQL = _with(RULE_FLAG_CTES, """
SELECT source_file, source_row, rule_id, matched FROM (
  SELECT source_file, source_row, 0 AS rule_id, r0 AS matched FROM survey_flags
  UNION ALL SELECT source_file, source_row, 1, r1 FROM survey_flags
  UNION ALL SELECT source_file, source_row, 2, r2 FROM survey_flags
  UNION ALL SELECT source_file, source_row, 3, r3 FROM survey_flags
  UNION ALL SELECT source_file, source_row, 4, r4 FROM survey_flags
  UNION ALL SELECT source_file, source_row, 5, r5 FROM survey_flags
)""")
ASSIGN_TARGET_SQL = _with(RULE_FLAG_CTES, "SELECT source_file, source_row, target FROM survey_trace")
RULE_TRACE_SQL = _with(RULE_FLAG_CTES, "SELECT source_file, source_row, rules, rule_count FROM survey_trace")
SURVEY_STREAM_CLASSIFY_SQL = _with(
    RULE_FLAG_CTES, "SELECT source_file, source_row, system_name, consolidate, rules, target FROM survey_trace"
)
REGISTRY_STREAM_INGEST_SQL = _with(LANDING_CTES, """
SELECT server_name, server_name_kind, environment, server_model, hardware_abstraction, num_cores, ram_gb,
       cpu_speed, source_file, source_row, loaded_at
FROM registry_kept""")
REGISTRY_FILE_UPSERT_SQL = """
SELECT server_name, server_name_kind, environment, server_model, num_cores, ram_gb, cpu_speed, comments,
       source_file, source_row, extracted_at, loaded_at
FROM asset_registry
QUALIFY row_number() OVER (PARTITION BY source_file, source_row ORDER BY loaded_at DESC) = 1"""
CAPACITY_PLANNING_RUN_SQL = CONSOLIDATION_REPORT_SQL
LIVE_CAPACITY_PLAN_SQL = CONSOLIDATION_REPORT_SQL
CONSOLIDATION_HEADROOM_SQL = _with(SERVERS_CTES, """,
per_tier AS (
  SELECT a.data_center, a.app_tier, a.target, count(*) AS n, sum(coalesce(a.present_state_cores, 0)) AS cores,
         sum(coalesce(a.present_state_ram_gb, 0)) AS ram, CAST(ceil(sum(coalesce(a.present_state_cores, 0)) / any_value(c.cores)) AS BIGINT) AS machines
  FROM assignments a LEFT JOIN target_catalog c ON a.target = c.target
  WHERE a.consolidate = 'Many' AND a.target <> ''
  GROUP BY a.data_center, a.app_tier, a.target
),
g AS (
  SELECT data_center, target, sum(n) AS servers, sum(cores) AS demand_cores, sum(machines) AS machines,
         sum(ram) AS demand_ram_gb
  FROM per_tier GROUP BY data_center, target
)
SELECT g.data_center, g.target, g.servers, g.demand_cores, g.machines, g.machines * c.cores AS capacity_cores,
       g.machines * c.cores - g.demand_cores AS spare_cores, g.demand_ram_gb,
       g.machines * c.memory_gb AS capacity_ram_gb, g.machines * c.memory_gb >= g.demand_ram_gb AS ram_covered
FROM g LEFT JOIN target_catalog c ON g.target = c.target""")
SERVERS_COMPACT_VIEW_SQL = _with(SERVERS_CTES, f""",
compact AS (
  SELECT {_strip('system_name')} AS system_name, {_strip('data_center')} AS data_center,
         {_strip('app_tier')} AS app_tier, {_strip('server_purpose')} AS server_purpose,
         {_strip('environment')} AS environment, present_state_cores, present_state_ram_gb,
         {_strip('server_model')} AS server_model, {_strip('hardware_model_description')} AS hardware_model_description,
         cpu_speed, consolidate, r0, r1, r2, r3, r4, r5, memory_gb, {_strip('site')} AS site,
         {_strip('applications')} AS applications, {_strip('power_state')} AS power_state,
         {_strip('server_name_kind')} AS server_name_kind, {_strip('server_model_dup')} AS server_model_dup,
         {_strip('cpu_model_dup')} AS cpu_model_dup
  FROM flagged
)
SELECT system_name, data_center, app_tier, server_purpose, environment, present_state_cores, present_state_ram_gb,
       server_model, hardware_model_description, cpu_speed, memory_gb, site, applications, power_state,
       server_name_kind, server_model_dup, cpu_model_dup, consolidate,
       concat_ws(', ', CASE WHEN r0 THEN '0' END, CASE WHEN r1 THEN '1' END, CASE WHEN r2 THEN '2' END,
                       CASE WHEN r3 THEN '3' END, CASE WHEN r4 THEN '4' END, CASE WHEN r5 THEN '5' END) AS rules,
       CASE WHEN r5 THEN 'Oversize' WHEN r4 THEN 'DL580-10-high' WHEN r3 THEN 'DL580-10-high'
            WHEN r2 THEN 'DL580-10-low' WHEN r1 THEN 'DL360-10-high' WHEN r0 THEN 'DL360-10-low'
            ELSE '' END AS target
FROM compact""")


def _normalized_source(table: str, key: str) -> str:
    return (
        f"(SELECT * REPLACE (lower(trim({key})) AS {key}) FROM {table} "
        "QUALIFY row_number() OVER (PARTITION BY source_file, source_row) = 1)"
    )


_NORMALIZED_SERVERS_CTES = (
    SERVERS_CTES.replace(_dedup("asset_registry"), _normalized_source("asset_registry", "server_name"))
    .replace(_dedup("hv_guests"), _normalized_source("hv_guests", "hostname"))
    .replace(_dedup("hv_hosts"), _normalized_source("hv_hosts", "hostname"))
    .replace(_dedup("server_survey"), _normalized_source("server_survey", "system_name"))
)
RECONCILE_SERVERS_NORMALIZED_KEYS_SQL = _with(_NORMALIZED_SERVERS_CTES, """
SELECT system_name, data_center, app_tier, server_purpose, environment, present_state_cores,
       present_state_ram_gb, server_model, cpu_speed, consolidate
FROM servers""")

PUBLISH_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql}) published) AS rows"
    for name, sql in [
        ("servers", CLASSIFY_SERVERS_SQL),
        ("targets", TARGET_CATALOG_REPORT_SQL),
        ("rules", RULES_REPORT_SQL),
        ("target_count", TARGET_COUNT_SQL),
        ("consolidation", CONSOLIDATION_REPORT_SQL),
        ("purpose_size_target", PURPOSE_SIZE_BY_TARGET_SQL),
        ("tier_purpose_target", TIER_PURPOSE_BY_TARGET_SQL),
        ("tier_target", TIER_BY_TARGET_SQL),
        ("model_target", MODEL_BY_TARGET_SQL),
    ]
)


# ---------------------------------------------------------------- further planning queries

SURVEY_DUPLICATE_COLUMNS = [
    "data_center", "app_tier", "server_purpose", "present_state_cores", "present_state_ram_gb",
    "survey_server_model", "environment", "survey_cpu_model", "os", "comments", "max_cpu_pct",
    "max_ram_used_gb", "present_state_storage_gb", "migration_method",
]


def survey_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey names listed on two or more sheet rows, with the columns that disagree."""
    return audit.duplicate_names(_survey_kept(Tables(spark, data_dir)), "system_name", SURVEY_DUPLICATE_COLUMNS)


def capacity_by_data_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines, capacity and spare cores per data center across all targets and tiers."""
    return reports.capacity_by_data_center(consolidation_report(spark, data_dir), _catalog(spark, data_dir))


def stale_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry landings whose rows a later landing of the same file replaced."""
    return audit.stale_landings(Tables(spark, data_dir).asset_registry)


def _differs_sql(c: str) -> str:
    return (
        f"CASE WHEN min({c}) IS DISTINCT FROM max({c}) OR (count({c}) > 0 AND count({c}) < count(*)) "
        f"THEN '{c}' END"
    )


SURVEY_DUPLICATE_NAMES_SQL = _with(LANDING_CTES, f"""
SELECT system_name, count(*) AS rows,
       list_sort(list_filter([{", ".join(_differs_sql(c) for c in SURVEY_DUPLICATE_COLUMNS)}], lambda x: x IS NOT NULL))
         AS differing_columns
FROM survey GROUP BY system_name HAVING count(*) > 1""")
CAPACITY_BY_DATA_CENTER_SQL = CONSOLIDATION_REPORT_SQL.replace(
    "SELECT g.*, CASE",
    "SELECT data_center, CAST(sum(count) AS BIGINT) AS servers,\n"
    "       CAST(coalesce(sum(CASE WHEN target = '' THEN count END), 0) AS BIGINT) AS unplaced_servers,\n"
    "       CAST(coalesce(sum(consolidated_count), 0) AS BIGINT) AS machines,\n"
    "       coalesce(sum(CASE WHEN target <> '' THEN present_state_cores END), 0) AS demand_cores,\n"
    "       coalesce(sum(consolidated_count * cores), 0) AS capacity_cores,\n"
    "       coalesce(sum(consolidated_count * cores), 0)\n"
    "         - coalesce(sum(CASE WHEN target <> '' THEN present_state_cores END), 0) AS spare_cores\n"
    "FROM (SELECT g.*, c.cores, CASE",
    1,
) + ") report_rows GROUP BY data_center\n"
STALE_LANDINGS_SQL = """
WITH per_row AS (SELECT DISTINCT source_file, source_row, loaded_at FROM asset_registry),
marked AS (
  SELECT *, loaded_at < max(loaded_at) OVER (PARTITION BY source_file, source_row) AS replaced FROM per_row
)
SELECT source_file, loaded_at, count(*) AS rows, count(*) FILTER (WHERE replaced) AS replaced_rows,
       count(*) FILTER (WHERE replaced) = count(*) AS stale
FROM marked GROUP BY source_file, loaded_at"""
