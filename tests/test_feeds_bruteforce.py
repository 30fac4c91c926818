"""The feed loads against a line-by-line Python reading of the same rules."""

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from loadwright.operators import conform
from loadwright.plans.feeds import FAMILIES, FeedRun

GUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")


def split(line, d):
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == d and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields, not quoted


def unquote(f):
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def convert(raw, col):
    t = col.data_type.lower()
    s = raw.strip()
    if t in ("int", "bigint", "smallint", "tinyint"):
        if not re.fullmatch(r"[+-]?\d+", s):
            return None
        v = int(s)
        lo, hi = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1),
                  "smallint": (-2**15, 2**15 - 1), "tinyint": (0, 255)}[t]
        return v if lo <= v <= hi else None
    if t == "bit":
        return {"1": True, "true": True, "0": False, "false": False}.get(s.lower())
    if t in ("decimal", "money"):
        p, sc = (19, 4) if t == "money" else (col.precision, col.scale)
        if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", s):
            return None
        try:
            v = Decimal(s).quantize(Decimal(1).scaleb(-sc), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return v if len(v.as_tuple().digits) - (-v.as_tuple().exponent) <= p - sc else None
    if t == "datetime":
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", s):
                try:
                    return dt.datetime.strptime(s, fmt)
                except ValueError:
                    continue
        return None
    if t == "uniqueidentifier":
        g = s[1:-1] if s.startswith("{") and s.endswith("}") and len(s) >= 2 else s
        return g.lower() if GUID.match(g) else None
    return raw


def expected(lines, cols, fmt):
    out = {}
    for _, r in lines.iterrows():
        line = r["line"]
        if line.startswith("\ufeff"):
            line = line[1:]
        if line.endswith("\r"):
            line = line[:-1]
        if line == "" or (fmt.header and r["line_no"] == 1):
            continue
        fields, balanced = split(line, fmt.delimiter)
        key = (r["file_name"], r["line_no"])
        if len(fields) != len(cols) or not balanced:
            out[key] = ("malformed", None, None)
            continue
        conv, trunc, values = None, None, []
        for f, c in zip(fields, cols):
            raw = unquote(f)
            raw = raw if raw != "" else None
            v = convert(raw, c) if raw is not None else None
            failed = raw is not None and v is None
            if v is None and not failed and c.default is not None:
                v = "<default>"
            if (failed or (v is None and not c.nullable)) and conv is None:
                conv = c.name
            if c.width is not None and isinstance(v, str) and v != "<default>" \
                    and len(v) > c.width and trunc is None:
                trunc = c.name
            values.append(v)
        if conv:
            out[key] = ("conversion", conv, None)
        elif trunc:
            out[key] = ("truncation", trunc, None)
        else:
            out[key] = (None, None, values)
    return out


@pytest.mark.parametrize("family", sorted(FAMILIES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_matches_line_by_line_reading(spark, family, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    run = FeedRun(spark, root, load_time=dt.datetime(2025, 1, 1))
    fam = FAMILIES[family]
    cols = run.schema(fam.target)
    lines = pd.read_parquet(os.path.join(root, "landing_lines.parquet"))
    lines = lines[lines["file_name"].str.startswith(fam.folder)]
    want = expected(lines, cols, fam.fmt)
    got = {(r["file_name"], r["line_no"]): r for r in run.parse(fam).collect()}
    assert set(got) == set(want)
    names = [conform.output_name(c, fam.fmt) for c in cols]
    for key, (reason, column, values) in want.items():
        row = got[key]
        assert (row["reason"], row["column_name"]) == (reason, column), (key, row["raw_line"])
        if values is None:
            continue
        for n, v in zip(names, values):
            if v != "<default>":
                assert row[n] == v, (key, n, row[n], v)
            else:
                assert row[n] is not None, (key, n)
