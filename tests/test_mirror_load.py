"""Exports of the landing log and their load into the mirror. All batches are made up."""

import json
from pathlib import Path

import pytest

from ratemart.plans import incremental
from ratemart.session import scratch_dir

LINE = '{"id":%d,"fetched_at":"2024-01-02T03:04:05.000006+00:00","source":"ecb","payload":%s}'


def load(spark, *payloads):
    export, mirror = scratch_dir(spark, "export"), scratch_dir(spark, "mirror")
    lines = [(LINE % (i, text),) for i, text in enumerate(payloads)]
    spark.createDataFrame(lines, "value string").write.text(export)
    return [r.payload for r in incremental.load_ndjson(spark, export, mirror).appended.orderBy("id").collect()]


def test_batches_of_one_file_are_exported_by_several_tasks(spark):
    export, setting = scratch_dir(spark, "export"), "spark.sql.adaptive.coalescePartitions.enabled"
    batches = spark.range(1, 101, numPartitions=1).selectExpr("id", "timestamp'2024-01-02' as fetched_at", "'ecb' as source", "'[]' as payload")
    spark.conf.set(setting, "false")
    try:
        assert incremental.export_ndjson(batches, export)
    finally:
        spark.conf.set(setting, "true")
    assert len([f for f in Path(export).glob("part-*") if f.stat().st_size]) > 4
    assert sorted(r.id for r in incremental.read_ndjson(spark, export).collect()) == list(range(1, 101))


def test_nested_payloads_are_loaded_as_they_stand_in_the_line(spark):
    payloads = ['[{"date":"2024-01-02","rate":1.50,"note":"é \\"x\\" \\n"}]', "[]", '{"a": [1, {"b": null}]}', "7"]
    assert load(spark, *payloads) == payloads


@pytest.mark.parametrize("scalar", ['"[1]"', "null"])
def test_strings_and_nulls_stay_json(spark, scalar):
    found = load(spark, scalar, '[{"rate":1.5}]')
    assert [json.loads(p) for p in found] == [json.loads(scalar), [{"rate": 1.5}]]


@pytest.mark.parametrize("bad", ['[{"rate":1.5]', "[nul]", '[{"rate":}]', "["])
def test_a_malformed_payload_fails_the_load(spark, bad):
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        load(spark, "[]", bad)
