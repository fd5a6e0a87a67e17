"""Physical plans: no shuffle on the filter path, one parse, no Python, pushed predicates."""

import contextlib
import io
import os
import re
import tempfile

import pytest

from jsonsieve.operators import audits, outputs
from jsonsieve.plans import Rule, RulePlan
from jsonsieve.sources.tables import read_records


@pytest.fixture(scope="module")
def wide_dir(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = read_records(spark, os.path.join(data_dir, "sf0.01"))
    src.repartition(16).write.parquet(folder + "/state_changes.parquet")
    return folder


def text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


RULES = [Rule.keep("k", "home.states.raw", "attributes.friendly_name", ".*Battery", "o1"),
         Rule.dropping("d", "home.states.raw", "entity_id", "sensor\\..*_dewpoint", "o2"),
         Rule.keep("g", "garage.states.raw", "entity_id", "sensor\\..*", "o3"),
         Rule.keep("c", "o1", "attributes.device_class", "battery", "o4")]


def test_route_is_one_narrow_stage(spark, wide_dir):
    routed = RulePlan(RULES).route(read_records(spark, wide_dir))
    plan = text(routed)
    assert "Exchange" not in plan
    assert plan.count("parseJson") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    pushed = re.findall(r"PushedFilters: \[[^\]]*\]", plan)
    assert pushed and "In(topic" in pushed[0]


def test_top_keys_limits_before_the_shuffle(spark, wide_dir):
    routed = RulePlan(RULES).route(read_records(spark, wide_dir))
    plan = text(outputs.top_keys(routed, 10))
    assert "WindowGroupLimit" in plan


def test_rules_are_compiled(spark, wide_dir):
    plan = text(RulePlan(RULES).route(read_records(spark, wide_dir)))
    assert re.search(r"\*\(\d+\) Generate explode", plan)


def test_field_catalog_never_sorts_payload_fields(spark, wide_dir):
    plan = text(audits.field_catalog(read_records(spark, wide_dir)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
