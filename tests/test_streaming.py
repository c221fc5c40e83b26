"""Streaming jobs on small topic files built here."""

import datetime as dt
import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

NOW = {"interval": None, "available_now": True}
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def msg(partition, offset, record, seconds=0):
    # Service-log messages made up for the test.
    value = None if record is None else (record if isinstance(record, str)
                                         else json.dumps(record)).encode()
    return ("svc-logs", partition, offset, T0 + dt.timedelta(seconds=seconds), None, value)


def rec(host, level, info, time="2026-03-01 00:00:00"):
    return {"hostname": host, "servicename": "svc", "time": time, "logtype": level,
            "loginfo": info}


def test_keyword_matching_is_a_broadcast_theta_join_without_python(spark):
    from tallyflow.plans.alerts import archive_daily_alerts, keyword_matches
    # Archive rows and rules made up for the test.
    archive = spark.createDataFrame(
        [('{"hostname":"h","servicename":"s","logtype":"WARN","loginfo":"disk"}', "d")],
        "logjson string, day string")
    rules = spark.createDataFrame([("disk", 1)], "keywords string, isenable int")
    plan = keyword_matches(archive, rules)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in plan and "Python" not in plan
    plan = archive_daily_alerts(archive, rules)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "Python" not in plan and "Cartesian" not in plan
