"""Uploaded JSON-array files and publishing, against a plain-Python check of each file."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import publishing
from ledgerline.schema import UPLOAD_FILE
from ledgerline.sources.tables import txn_log
from tests import plain_rules as ref


def _reject_constant(name):
    raise ValueError(name)


def _check_file(body: str):
    """(valid, count) of one file by the stated rules, in plain Python."""
    text = body[1:] if body.startswith("﻿") else body
    try:
        value, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return False, None
    if not isinstance(value, list):
        return False, None
    for element in value:
        if element is None or ref.decode(json.dumps(element, ensure_ascii=False).encode("utf-8")) is None:
            return False, None
    return True, len(value)


# Hand-made upload bodies; none is real traffic.
GOOD = '﻿[{"transactionId":"g1","userId":"U1","amount":12.5,"location":"X","type":"debit","items":[]}]'
EMPTY = "[]"
TRAILING_COMMA = '[{"transactionId":"t1","amount":1},]'
SINGLE_OBJECT = '{"transactionId":"s1","amount":1}'
BAD_ELEMENT = '[{"transactionId":"b1","amount":1},{"transactionId":"b2","amount":"abc"}]'


def _files(spark, bodies):
    import datetime as dt

    rows = [(f"uploads/{i}.json", dt.datetime(2026, 3, 2), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, UPLOAD_FILE)


def test_publish_counts_what_it_wrote(spark, sf001):
    work = tempfile.mkdtemp()
    log = txn_log(spark, sf001)
    n = publishing.publish(log, f"{work}/topic", key="userId")
    written = spark.read.parquet(f"{work}/topic")
    assert n == log.count() == written.count()
    assert written.where(F.col("key").isNull()).count() == log.where(F.col("userId").isNull()).count()
