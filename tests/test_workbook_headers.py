"""Workbooks with sheet-style headers land under the schema's column names."""

import os
import tempfile

from fleetplan.config import header_to_column


def test_header_naming_rule():
    assert header_to_column("Server Name") == "server_name"
    assert header_to_column("ServerName") == "server_name"
    assert header_to_column("RAM (GB)") == "ram_gb"
    assert header_to_column("# Cores") == "num_cores"
    assert header_to_column("Max CPU %") == "max_cpu_pct"
    assert header_to_column("CPU model") == "survey_cpu_model"
    assert header_to_column("CPU Model") == "cpu_model"
