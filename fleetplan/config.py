"""Fixed planning configuration: the default catalog and rules, CPU speed
recodes and the column lists of the compact server view.

The catalog and the rules normally come from their tables
(``target_catalog`` and ``placement_rules``); the defaults here describe the
same planning policy for callers that have no such tables.
"""

from __future__ import annotations

import re

# Hardware classes: (target, cores per machine, memory GB per machine).
# The empty target is the class of servers no rule places; it has no capacity.
DEFAULT_CATALOG = [
    ("DL360-10-low", 48.0, 768.0),
    ("DL360-10-high", 48.0, 1536.0),
    ("DL580-10-low", 96.0, 1536.0),
    ("DL580-10-high", 96.0, 3072.0),
    ("Oversize", 112.0, 3072.0),
    ("", None, None),
]

# Placement rules: (rule id, Spark SQL predicate, target). Every rule is tested
# against every server; the matching rule with the highest id sets the target.
DEFAULT_RULES = [
    (0, "present_state_ram_gb <= 768 AND present_state_cores <= 48", "DL360-10-low"),
    (
        1,
        "present_state_ram_gb > 768 AND present_state_ram_gb < 1536 AND present_state_cores <= 48",
        "DL360-10-high",
    ),
    (2, "present_state_cores > 48 AND present_state_ram_gb <= 1536", "DL580-10-low"),
    (3, "present_state_ram_gb > 1536", "DL580-10-high"),
    (4, "consolidate = 'One'", "DL580-10-high"),
    (5, "present_state_cores > 96", "Oversize"),
]

# Exact CPU speed spellings and their value in MHz. The last entry is a full
# CPU model text that stands in for a missing speed.
CPU_SPEED_RECODES = {
    "2.40GHz": 2400,
    "2.50GHz": 2500,
    "2.13GHz": 2130,
    "Intel(R) Xeon(R) CPU E7- 4870  @ 2.40GHz": 2400,
}

# Server purposes that need a dedicated machine contain one of these words
# (case-sensitive, matched after sentence case).
DEDICATED_PURPOSE_WORDS = ("Customer", "drm")

# Hardware abstraction labels for blank values, and the model that marks a
# virtual guest (compared ignoring case).
VIRTUAL_GUEST_LABEL = "Vmguest"
BARE_METAL_LABEL = "Bare-metal"
VIRTUAL_MODEL = "vmware virtual platform"

# Core consolidation ratios by hardware generation keyword (ignoring case);
# the first keyword found wins, and 1.0 applies otherwise.
GENERATION_RATIOS = [("g7", 0.8), ("gen9", 0.9)]

# Sheet headers whose column name does not follow from the naming rule: the
# survey's lower-case model headers (which differ from other headers only by
# case) and the production master's key header written as one word.
HEADER_RENAMES = {
    "CPU model": "survey_cpu_model",
    "Server model": "survey_server_model",
    "ServerName": "server_name",
}


def plain_column(header: str) -> str:
    """A sheet header in lower snake_case, '#' read as 'num', '%' as 'pct'."""
    text = header.replace("#", " num ").replace("%", " pct ").lower()
    return "_".join(part for part in re.split(r"[^0-9a-z]+", text) if part)


def header_to_column(header: str) -> str:
    """Column name for a sheet header."""
    return HEADER_RENAMES.get(header, plain_column(header))


# Renamed columns by the name their header has in sheets without that column:
# 'Server model' is survey_server_model in the survey and server_model elsewhere.
RENAMED_COLUMNS = {plain_column(header): column for header, column in HEADER_RENAMES.items()}


# Columns the compact server view shows, in order.
COMPACT_COLUMNS = [
    "system_name", "data_center", "app_tier", "server_purpose", "environment",
    "present_state_cores", "present_state_ram_gb", "server_model",
    "hardware_model_description", "cpu_speed", "memory_gb", "site", "applications",
    "power_state", "server_name_kind", "server_model_dup", "cpu_model_dup",
    "consolidate", "rules", "target",
]

# Largest configuration table (catalog or rule set) that is collected to the
# driver and inlined into expressions.
MAX_CONFIG_ROWS = 10_000
