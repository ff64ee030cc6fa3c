"""Upload-line parsing checked against a plain-Python reading of the same lines."""

import csv
import datetime as dt
import math
import re

import duckdb
import pandas as pd

from slotwise.functions.text import casefold
from slotwise.plans.standard import REPORTING_PERIOD
from slotwise.sources import tables
from tests.frames import assert_same_rows

TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")
NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _fields(body):
    return next(csv.reader([body], delimiter=",", quotechar='"', doublequote=True)) if body else [""]


def _ts(text):
    if text is None or not TS.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def _value(text):
    if text is None:
        return None
    t = text.strip()
    if not NUM.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def judge(line):
    clean = line[:-1] if line.endswith("\r") else line
    if clean == "":
        return "empty", None
    body = clean[1:] if clean.startswith("\ufeff") else clean
    f = _fields(body)
    if f[0] == "SensorId":
        return "header", None
    if len(f) != 4:
        return "field_count", None
    t = _ts(f[2])
    if t is None:
        return "bad_timestamp", None
    v = _value(f[3])
    if v is None:
        return "bad_value", None
    return None, (f[0] or None, f[1] or None, t, v)


def lenient(line):
    clean = line[:-1] if line.endswith("\r") else line
    if clean == "":
        return None
    body = clean[1:] if clean.startswith("\ufeff") else clean
    f = (_fields(body) + [None] * 4)[:4]
    return (f[0] or None, f[1] or None, _ts(f[2]), _value(f[3]))


def test_case_folding_of_every_letter(spark):
    letters = [chr(i) for i in range(0x20000) if not 0xD800 <= i < 0xE000 and chr(i).casefold() != chr(i)]
    letters += ["Straße", "STRASSE", "ΟΔΟΣ", "οδος", "οδοσ", "ı", "i"]
    df = spark.createDataFrame([(i, c, c.casefold()) for i, c in enumerate(letters)], "i long, raw string, folded string")
    apart = df.where(casefold("raw") != casefold("folded")).select("raw").collect()
    assert not apart, [hex(ord(r.raw[0])) for r in apart]
    assert df.where("raw IN ('ı', 'i')").select(casefold("raw")).distinct().count() == 2
