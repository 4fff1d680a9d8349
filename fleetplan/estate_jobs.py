"""Job entry points over all known hosts, and plans under other assumptions.

Like ``fleetplan.jobs``: one function per query, each ``(spark, data_dir)``, with
DuckDB SQL beside it (``*_SQL``) where SQL states the result independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan import jobs
from fleetplan.operators.classify import load_catalog, load_rules
from fleetplan.plans import audit, hosts, reconcile, run, scenarios
from fleetplan.session import job_dir
from fleetplan.sources.tables import Tables


def _host_master(t: Tables) -> DataFrame:
    return hosts.host_master(hosts.host_rows(t))


def host_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per host over all five sheets."""
    return _host_master(Tables(spark, data_dir))


def host_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a host's recorded values stayed the same."""
    return hosts.host_history(hosts.host_rows(Tables(spark, data_dir)))


def hypervisor_release_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Virtualisation hosts that become empty once all surveyed guests have moved."""
    t = Tables(spark, data_dir)
    return hosts.hypervisor_release_plan(reconcile.hypervisor_union(t), _host_master(t))


def _application_hosts(t: Tables) -> DataFrame:
    return hosts.application_hosts(reconcile.kept_registry(t), reconcile.kept_prod_master(t))


def application_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts, size and data centers of every application."""
    t = Tables(spark, data_dir)
    return hosts.application_footprint(_application_hosts(t), _host_master(t))


def application_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications that share surveyed servers, and so move together."""
    t = Tables(spark, data_dir)
    return hosts.application_overlaps(_application_hosts(t), _host_master(t))


def estate_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines needed if every known host moved, each counted once."""
    t = Tables(spark, data_dir)
    return hosts.estate_plan(_host_master(t), load_rules(t.placement_rules), load_catalog(t.target_catalog))


def retirement_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed servers that some source marks as retired, and whether others disagree."""
    t = Tables(spark, data_dir)
    return hosts.retirement_review(t, _host_master(t))


def peak_use_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines for installed sizes next to those for measured peak use."""
    t = Tables(spark, data_dir)
    return scenarios.peak_use_plan(jobs.assignments_table(spark, data_dir), load_rules(t.placement_rules), load_catalog(t.target_catalog))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the machine plan would change if one placement rule were dropped, for each rule."""
    t = Tables(spark, data_dir)
    return scenarios.rule_change_impact(jobs.assignments_table(spark, data_dir), load_rules(t.placement_rules), load_catalog(t.target_catalog))


def plan_history_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines needed per hardware class at the end of each month in which files landed."""
    t = Tables(spark, data_dir)
    return scenarios.plan_history(t, load_rules(t.placement_rules), load_catalog(t.target_catalog))


def strict_cpu_speed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One strict run that writes the registry's CPU speeds only if all can be read, and how it ended."""
    speeds = jobs.cpu_speed_mhz(spark, data_dir)
    checked, unreadable = speeds.agg(F.count(F.lit(1)), F.count(F.when(audit.is_unreadable(), 1))).first()
    try:
        written = run.write_speeds(spark, speeds, job_dir(spark, "cpu_speeds", data_dir), strict=True)
        failed = False
    except audit.UnreadableSpeeds:
        written, failed = 0, True
    return spark.createDataFrame(
        [(failed, checked, unreadable, written)], "failed boolean, checked_rows bigint, unreadable_rows bigint, written_rows bigint"
    )


# ---------------------------------------------------------------- expected-result SQL


def _best(*values: str) -> str:
    """The latest row's value of the first column that any row has; each value is (source, column)."""
    order = "ORDER BY extracted_at DESC, source_file DESC, source_row DESC, sheet DESC"
    return "coalesce(" + ", ".join(
        f"first({c} {order}) FILTER (WHERE source = '{s}' AND {c} IS NOT NULL)" for s, c in (v.split(".") for v in values)
    ) + ")"


HOST_CTES = jobs.SERVERS_CTES + f""",
listed AS (
  SELECT lower(trim(system_name)) AS host_key, 'survey' AS source, 'survey' AS sheet, extracted_at, source_file, source_row,
         data_center, server_purpose, environment, NULL::VARCHAR AS model, NULL::VARCHAR AS other_model,
         present_state_cores AS cores, present_state_ram_gb AS ram_gb, migration_method AS fate, NULL::VARCHAR AS apps
  FROM survey
  UNION ALL
  SELECT lower(trim(server_name)), 'registry', 'registry', extracted_at, source_file, source_row, NULL, NULL, environment,
         server_model, hardware_model_description, num_cores, ram_gb, state, applications
  FROM registry_kept
  UNION ALL
  SELECT lower(trim(server_name)), 'prod_master', 'prod_master', extracted_at, source_file, source_row, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL, status, replace(application, ',', chr(1))
  FROM prod_kept
  UNION ALL
  SELECT lower(trim(hostname)), 'hypervisor', sheet, extracted_at, source_file, source_row, NULL, NULL, environment,
         NULL, NULL, cpu, memory_gb, NULL, NULL
  FROM hv_union WHERE hostname IS NOT NULL
),
master AS (
  SELECT host_key, list_sort(list_distinct(list(source))) AS sources, count(*) AS listings,
         bool_or(sheet = 'hosts') AS is_hypervisor_host, bool_or(source = 'survey') AS surveyed,
         {_best('survey.data_center')} AS data_center, {_best('survey.server_purpose')} AS server_purpose,
         {_best('survey.environment', 'registry.environment', 'hypervisor.environment')} AS environment,
         {_best('registry.model', 'registry.other_model')} AS server_model,
         {_best('survey.cores', 'hypervisor.cores', 'registry.cores')} AS cores,
         {_best('survey.ram_gb', 'hypervisor.ram_gb', 'registry.ram_gb')} AS ram_gb
  FROM listed GROUP BY host_key
),
runs_on AS (
  SELECT DISTINCT replace(lower(trim(unnest(string_split(apps, ',')))), chr(1), ',') AS application, host_key FROM listed
)"""

HOST_MASTER_SQL = jobs._with(HOST_CTES, "SELECT * EXCLUDE (surveyed) FROM master")
HYPERVISOR_RELEASE_PLAN_SQL = jobs._with(HOST_CTES, """,
guests AS (
  SELECT DISTINCT lower(trim(parent_esx)) AS parent, lower(trim(hostname)) AS guest,
         CASE WHEN hostname IS NULL THEN source_file || chr(1) || source_row END AS nameless
  FROM hv_union WHERE sheet = 'guests' AND parent_esx IS NOT NULL
),
parents AS (SELECT parent AS host_key FROM guests UNION SELECT host_key FROM master WHERE is_hypervisor_host)
SELECT p.host_key, coalesce(any_value(m.is_hypervisor_host), false) AS listed, count(g.parent) AS guests,
       count(s.host_key) AS surveyed_guests, count(g.parent) = count(s.host_key) AS released,
       any_value(m.cores) AS cores, any_value(m.ram_gb) AS ram_gb
FROM parents p LEFT JOIN guests g ON g.parent = p.host_key
LEFT JOIN master s ON s.host_key = g.guest AND s.surveyed LEFT JOIN master m ON m.host_key = p.host_key
GROUP BY p.host_key""")
APPLICATION_FOOTPRINT_SQL = jobs._with(HOST_CTES, """
SELECT application, count(*) AS hosts, count(*) FILTER (WHERE surveyed) AS surveyed_hosts,
       sum(coalesce(cores, 0)) AS cores, sum(coalesce(ram_gb, 0)) AS ram_gb,
       coalesce(list_sort(list_distinct(list(lower(trim(data_center))) FILTER (WHERE data_center IS NOT NULL))), []) AS data_centers
FROM runs_on JOIN master USING (host_key) WHERE application <> '' GROUP BY application""")
APPLICATION_OVERLAPS_SQL = jobs._with(HOST_CTES, """,
moving AS (SELECT application, host_key, cores FROM runs_on JOIN master USING (host_key) WHERE surveyed AND application <> '')
SELECT a.application AS application_a, b.application AS application_b, count(*) AS shared_hosts,
       (SELECT count(*) FROM moving m WHERE m.application = a.application) AS hosts_a,
       (SELECT count(*) FROM moving m WHERE m.application = b.application) AS hosts_b, sum(coalesce(a.cores, 0)) AS shared_cores
FROM moving a JOIN moving b ON a.host_key = b.host_key AND a.application < b.application
GROUP BY a.application, b.application""")
ESTATE_PLAN_SQL = jobs._with(HOST_CTES, """,
moving AS (
  SELECT surveyed, cores, ram_gb,
         CASE WHEN contains(purpose, 'Customer') OR contains(purpose, 'drm') THEN 'One' ELSE 'Many' END AS consolidate
  FROM (SELECT *, upper(left(coalesce(server_purpose, ''), 1)) || lower(substr(coalesce(server_purpose, ''), 2)) AS purpose FROM master)
  WHERE surveyed OR NOT is_hypervisor_host
),
placed AS (
  SELECT *, CASE WHEN cores > 96 THEN 'Oversize' WHEN consolidate = 'One' OR ram_gb > 1536 THEN 'DL580-10-high'
                 WHEN cores > 48 AND ram_gb <= 1536 THEN 'DL580-10-low'
                 WHEN ram_gb > 768 AND ram_gb < 1536 AND cores <= 48 THEN 'DL360-10-high'
                 WHEN ram_gb <= 768 AND cores <= 48 THEN 'DL360-10-low' ELSE '' END AS target
  FROM moving
)
SELECT surveyed, consolidate, p.target, count(*) AS hosts, sum(coalesce(p.cores, 0)) AS cores,
       CASE WHEN consolidate = 'One' THEN count(*)
            ELSE CAST(ceil(sum(coalesce(p.cores, 0)) / any_value(c.cores)) AS BIGINT) END AS machines
FROM placed p LEFT JOIN target_catalog c ON p.target = c.target GROUP BY surveyed, consolidate, p.target""")
RETIREMENT_REVIEW_SQL = jobs._with(HOST_CTES, """,
said AS (
  SELECT host_key,
         arg_max(lower(trim(fate)), (extracted_at, source_file, source_row)) FILTER (WHERE source = 'survey') AS migration_method,
         arg_max(lower(trim(fate)), (extracted_at, source_file, source_row)) FILTER (WHERE source = 'registry') AS state,
         arg_max(lower(trim(fate)), (extracted_at, source_file, source_row)) FILTER (WHERE source = 'prod_master') AS status
  FROM listed WHERE trim(fate) <> '' GROUP BY host_key
)
SELECT host_key, migration_method, state, status,
       coalesce(migration_method <> 'retire', false) OR coalesce(state <> 'decommissioned', false)
       OR coalesce(status <> 'retired', false) AS disputed, cores, ram_gb
FROM said JOIN master USING (host_key)
WHERE surveyed AND (migration_method = 'retire' OR state = 'decommissioned' OR status = 'retired')""")
STRICT_CPU_SPEED_RUN_SQL = f"""
SELECT count(*) FILTER (WHERE bad) > 0 AS failed, count(*) AS checked_rows, count(*) FILTER (WHERE bad) AS unreadable_rows,
       CASE WHEN count(*) FILTER (WHERE bad) > 0 THEN 0 ELSE count(*) END AS written_rows
FROM (SELECT cpu_speed IS NOT NULL AND cpu_speed_mhz IS NULL AS bad FROM ({jobs.CPU_SPEED_MHZ_SQL}))"""
