"""Coercion rules against plain-Python versions of the same rules on generated text."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from marketlake.functions.coerce import number_or_zero, timestamp_or_null, whole_number_or_zero

_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")
_SPACE = " \t\n\r\f\v"


def _number(text):
    if text is None:
        return 0.0
    t = text.strip(_SPACE)
    if not _NUMBER.fullmatch(t):
        return 0.0
    v = float(t)
    return v if math.isfinite(v) else 0.0


def _time(text):
    if text is None:
        return None
    t = text.strip(_SPACE)
    if not _TIME.fullmatch(t):
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if " " in t else "%Y-%m-%d"
    try:
        return dt.datetime.strptime(t, fmt)
    except ValueError:
        return None


def _number_text(rnd):
    parts = [rnd.choice(["", "", "+", "-"]), str(rnd.randint(0, 99999)) if rnd.random() < 0.9 else ""]
    if rnd.random() < 0.5:
        parts += [".", str(rnd.randint(0, 999)) if rnd.random() < 0.8 else ""]
    if rnd.random() < 0.2:
        parts += [rnd.choice("eE"), rnd.choice(["", "+", "-"]), str(rnd.randint(0, 400))]
    text = "".join(parts)
    noise = rnd.random()
    if noise < 0.1:
        text = text.replace(".", ",")
    elif noise < 0.2:
        text = rnd.choice(["R$ ", "$", "~", "0x"]) + text
    elif noise < 0.3:
        text = rnd.choice([" ", "\t", "  "]) + text + rnd.choice([" ", "\n", ""])
    elif noise < 0.35:
        text = text + rnd.choice(["d", "f", "D", "%", "abc"])
    elif noise < 0.4:
        text = rnd.choice(["NaN", "inf", "-Infinity", "", "n/a", "1.2.3", "--1", "."])
    return text


def _time_text(rnd):
    y, m, d = rnd.randint(1990, 2030), rnd.randint(0, 13), rnd.randint(0, 32)
    h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
    text = f"{y:04d}-{m:02d}-{d:02d}" + (f" {h:02d}:{mi:02d}:{s:02d}" if rnd.random() < 0.7 else "")
    noise = rnd.random()
    if noise < 0.1:
        text = f"{d:02d}/{m:02d}/{y:04d} {h:02d}:{mi:02d}"
    elif noise < 0.2:
        text = " " + text + " "
    elif noise < 0.25:
        text = text.replace("-", "/")
    elif noise < 0.3:
        text = text + ".5"
    return text


def test_number_rule_matches_plain_python(spark):
    rnd = random.Random(5)
    texts = [_number_text(rnd) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["n"], r["w"]) for r in df.select("i", number_or_zero("t").alias("n"), whole_number_or_zero("t").alias("w")).collect()}
    for i, t in enumerate(texts):
        want = _number(t)
        assert got[i][0] == want, (t, got[i][0], want)
        if abs(want) < 2**62:
            assert got[i][1] == int(want), (t, got[i][1], int(want))


def test_time_rule_matches_plain_python(spark):
    rnd = random.Random(9)
    texts = [_time_text(rnd) for _ in range(3000)] + [None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["ts"] for r in df.select("i", timestamp_or_null("t").alias("ts")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _time(t), (t, got[i], _time(t))
