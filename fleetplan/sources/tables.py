"""Explicit schemas of the landed sheet tables and their readers.

Each sheet lands as one Parquet dataset (a file or a folder of files) named
after the sheet kind. Reading with an explicit schema keeps the job stable
when a landing adds a column and lets Parquet prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_COLUMNS = ["source_file", "source_row", "extracted_at", "loaded_at"]

_LANDING_DDL = "source_file string, source_row bigint, extracted_at timestamp, loaded_at timestamp"

SCHEMAS = {
    "asset_registry": (
        "server_name string, server_name_kind string, environment string, "
        "server_model string, hardware_abstraction string, "
        "hardware_model_description string, num_cores double, ram_gb double, "
        "cpu_model string, cpu_speed string, specint double, os string, "
        "ip_address string, server_serial_number string, site string, state string, "
        "comments string, applications string, add_date timestamp, " + _LANDING_DDL
    ),
    "prod_master": (
        "server_name string, server_name_kind string, environment string, "
        "application string, owner_group string, status string, " + _LANDING_DDL
    ),
    "hv_guests": (
        "hostname string, cpu double, memory_gb double, environment string, os string, "
        "esx_cluster string, parent_esx string, vcenter string, power_state string, "
        "comments string, " + _LANDING_DDL
    ),
    "hv_hosts": (
        "hostname string, cpu double, memory_gb double, environment string, "
        "esx_cluster string, vcenter string, server_model string, cpu_model string, "
        + _LANDING_DDL
    ),
    "server_survey": (
        "system_name string, data_center string, app_tier string, server_purpose string, "
        "present_state_cores double, present_state_ram_gb double, "
        "survey_server_model string, environment string, survey_cpu_model string, "
        "os string, comments string, max_cpu_pct double, max_ram_used_gb double, "
        "present_state_storage_gb double, migration_method string, " + _LANDING_DDL
    ),
    "target_catalog": "target string, cores double, memory_gb double",
    "placement_rules": "rule_id int, predicate string, target string",
}

# Double columns of each sheet, where a NaN cell means a missing value.
DOUBLE_COLUMNS = {
    name: [
        part.split()[0]
        for part in ddl.split(", ")
        if part.split()[1] == "double"
    ]
    for name, ddl in SCHEMAS.items()
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def input_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A text that changes when any file of the named tables is added, removed or rewritten.

    Only file names, sizes and times are read, and only their sum is collected.
    """
    parts = []
    for name in names:
        files = read_table(spark, data_dir, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
        )
        mark = F.xxhash64(*files.columns).cast("decimal(38,0)")
        parts.append(f"{name}:{files.distinct().agg(F.sum(mark)).first()[0]}")
    return ",".join(parts)


class Tables:
    """The seven input tables of one data folder, read lazily by name.

    Each table is read once per instance, so every use of it in a plan
    shares one scan definition (and one file listing).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._read: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, sheets: dict[str, DataFrame]) -> Tables:
        """Tables whose rows are given instead of read from a folder."""
        tables = cls(spark, "")
        tables._read.update(sheets)
        return tables

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.data_dir, name)
        return self._read[name]
