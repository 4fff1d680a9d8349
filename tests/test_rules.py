"""Golden servers on the rule boundaries, and the consolidation report they give."""

from fleetplan.operators.classify import load_catalog, load_rules
from fleetplan.plans import classify, reports
from fleetplan.plans.reconcile import clean_text, with_policy

SCHEMA = (
    "system_name string, data_center string, app_tier string, server_purpose string, "
    "present_state_cores double, present_state_ram_gb double"
)

# made-up servers for the test: name, data center, tier, purpose, cores, RAM,
# then the expected policy, rule ids and target
GOLDEN = [
    ("h01", "Dc1", "App", "web", 48, 768, "Many", "0", "DL360-10-low"),
    ("h02", "Dc1", "App", "web", 8, 64, "Many", "0", "DL360-10-low"),
    ("h03", "Dc1", "App", "web", 48, 769, "Many", "1", "DL360-10-high"),
    ("h04", "Dc1", "App", "web", 48, 1536, "Many", "", ""),
    ("h05", "Dc1", "App", "web", 49, 1536, "Many", "2", "DL580-10-low"),
    ("h06", "Dc1", "App", "web", 96, 1537, "Many", "3", "DL580-10-high"),
    ("h07", "Dc1", "App", "web", 97, 512, "Many", "2, 5", "Oversize"),
    ("h08", "Dc1", "Db", "CUSTOMER db", 4, 32, "One", "0, 4", "DL580-10-high"),
    ("h09", "Dc1", "Db", "billing DRM", 4, 32, "One", "0, 4", "DL580-10-high"),
    ("h10", "Dc1", "Db", "DRM batch", 4, 32, "Many", "0", "DL360-10-low"),
    ("h11", "Dc1", "Db", "big customer", 4, 32, "Many", "0", "DL360-10-low"),
    ("h12", "Dc2", "Db", "customer care", 128, 4096, "One", "3, 4, 5", "Oversize"),
    ("h13", "Dc2", "Db", None, None, 2048, "Many", "3", "DL580-10-high"),
    ("h14", "Dc2", "Db", "web", 16, None, "Many", "", ""),
]

CONSOLIDATION = {
    ("Dc1", "App", "Many", ""): (1, 48, None),
    ("Dc1", "App", "Many", "DL360-10-high"): (1, 48, 1),
    ("Dc1", "App", "Many", "DL360-10-low"): (2, 56, 2),
    ("Dc1", "App", "Many", "DL580-10-high"): (1, 96, 1),
    ("Dc1", "App", "Many", "DL580-10-low"): (1, 49, 1),
    ("Dc1", "App", "Many", "Oversize"): (1, 97, 1),
    ("Dc1", "Db", "Many", "DL360-10-low"): (2, 8, 1),
    ("Dc1", "Db", "One", "DL580-10-high"): (2, 8, 2),
    ("Dc2", "Db", "Many", ""): (1, 16, None),
    ("Dc2", "Db", "Many", "DL580-10-high"): (1, 0, 0),
    ("Dc2", "Db", "One", "Oversize"): (1, 128, 1),
}


def golden_assignments(spark):
    rows = [(n, d, t, p, None if c is None else float(c), None if r is None else float(r)) for n, d, t, p, c, r, *_ in GOLDEN]
    servers = with_policy(clean_text(spark.createDataFrame(rows, SCHEMA)))
    return classify.classify(servers, load_rules(None))


def test_golden_rules_and_targets(spark):
    got = {r.system_name: (r.consolidate, r.rules, r.target) for r in golden_assignments(spark).collect()}
    for name, *_, policy, rules, target in GOLDEN:
        assert got[name.capitalize()] == (policy, rules, target), name


def test_golden_consolidation_report(spark):
    report = reports.consolidation_report(golden_assignments(spark), load_catalog(None))
    got = {
        (r.data_center, r.app_tier, r.consolidate, r.target): (r["count"], r.present_state_cores, r.consolidated_count)
        for r in report.collect()
    }
    assert got == CONSOLIDATION


def test_target_is_last_matching_rule(spark):
    rules = {r.rule_id: r.target for r in load_rules(None)}
    for r in golden_assignments(spark).collect():
        if r.rules:
            assert rules[int(r.rules.split(", ")[-1])] == r.target
        else:
            assert r.target == ""


def test_classification_is_one_projection(spark):
    plan = golden_assignments(spark)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_trailing_separator_removed_everywhere(spark):
    # a made-up server whose text fields end in the list separator
    df = spark.createDataFrame(
        [("a, b, ", "Dc1, ", "App", "web", 8.0, 64.0)], SCHEMA
    )
    out = classify.classify(with_policy(clean_text(df)), load_rules(None)).collect()[0]
    assert out.system_name == "A, b"
    assert out.data_center == "Dc1"


def test_null_operand_never_matches(spark):
    df = with_policy(clean_text(spark.createDataFrame([("x", "d", "t", "p", None, None)], SCHEMA)))
    flags = classify.rule_match_flags(df, load_rules(None), ["system_name"]).collect()
    assert all(r.matched is False for r in flags)
