"""Catalog and request reports against a plain-Python reading of the same XML."""

import os
import xml.etree.ElementTree as ET
from collections import defaultdict

import pandas as pd
import pytest

from loadwright.plans import history

STATUS = {0: "Queued", 1: "Started", 2: "Finished", 3: "Stopped", 4: "Failed"}


def tables(folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    return (pd.read_parquet(os.path.join(root, "processes.parquet")),
            pd.read_parquet(os.path.join(root, "requests.parquet")), root)


def steps_of(processes):
    out = []
    for _, p in processes[processes["kind"] == 0].iterrows():
        doc = ET.fromstring(p["definition"])
        proc = doc.find("Process")
        if proc is None:
            continue
        for s in proc.findall("Step"):
            out.append((int(p["process_id"]), p["process_name"], int(s.get("ID")), s.get("Name"),
                        int(s.get("TypeID")) if s.get("TypeID") is not None else 1,
                        s.get("TypeName") if s.get("TypeName") is not None else "Staging"))
    return out


def entries_of(steps):
    low = {}
    for pid, name, sid, _, tid, tname in steps:
        key = (pid, name, tid, tname)
        low[key] = min(low.get(key, sid), sid)
    return low


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request):
    return tables(request.param)


def test_steps_and_entries(spark, data):
    processes, _, root = data
    steps = steps_of(processes)
    got = sorted(tuple(r) for r in history.process_steps(spark, root).collect())
    assert got == sorted(steps)
    want = sorted((*k, v) for k, v in entries_of(steps).items())
    assert sorted(tuple(r) for r in history.stage_entry_steps(spark, root).collect()) == want


def test_process_status(spark, data):
    processes, requests, root = data
    entries = entries_of(steps_of(processes))
    period = requests[(requests["calendar_year"] == 2022) & (requests["calendar_month"] == 3)
                      & requests["request_status"].between(0, 4)]
    want = []
    for (pid, pname, tid, tname), start in entries.items():
        runs = period[(period["process_id"] == pid) & (period["start_step_id"] == start)]
        runs = runs.sort_values("queue_id", ascending=False)
        cur = runs.iloc[0] if len(runs) > 0 else None
        prev = runs.iloc[1] if len(runs) > 1 else None
        cs = int(cur["request_status"]) if cur is not None else 5
        ps = int(prev["request_status"]) if prev is not None else 6
        want.append((pid, start, tname, cs, ps,
                     None if cur is None else pd.Timestamp(cur["requested_date"]).to_pydatetime(),
                     None if prev is None else pd.Timestamp(prev["requested_date"]).to_pydatetime()))
    got = [(r["process_id"], r["start_step_id"], r["step_type_name"], r["request_status"],
            r["previous_request_status"], r["requested_date"], r["previous_requested_date"])
           for r in history.process_status(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_process_history_numbering(spark, data):
    processes, requests, root = data
    entries = entries_of(steps_of(processes))
    rows = []
    for (pid, pname, tid, tname), start in entries.items():
        runs = requests[(requests["process_id"] == pid) & (requests["start_step_id"] == start)
                        & requests["request_status"].between(0, 4)]
        for year, group in runs.groupby("calendar_year"):
            for n, (_, r) in enumerate(group.sort_values("queue_id", ascending=False).iterrows(), 1):
                rows.append((n, pid, tname, start, int(r["queue_id"]),
                             STATUS[int(r["request_status"])]))
    got = history.process_history(spark, root).collect()
    assert sorted((r["process_serial_no"], r["process_id"], r["step_type_name"],
                   r["start_step_id"], r["queue_id"], r["status"]) for r in got) == sorted(rows)
    order = [(r["process_id"], r["step_type_name"], r["calendar_year"], r["process_serial_no"])
             for r in got]
    assert order == sorted(order)


def test_options_and_effective_steps(spark, data):
    processes, requests, root = data
    steps = steps_of(processes)
    by_process = defaultdict(list)
    for pid, _, sid, _, tid, _ in steps:
        by_process[pid].append((sid, tid))
    options, want = [], []
    for _, r in requests.iterrows():
        listed = {}
        if r["process_option"] is not None:
            for p in ET.fromstring(r["process_option"]).findall("Process"):
                for s in p.findall("Steps"):
                    for x in s.findall("StepID"):
                        options.append((int(r["queue_id"]), int(p.get("ID")), s.get("UsageType"),
                                        int(x.text)))
                        if int(p.get("ID")) == r["process_id"]:
                            listed.setdefault("usage", s.get("UsageType").upper())
                            listed.setdefault("ids", []).append(int(x.text))
        mine = by_process.get(int(r["process_id"]), [])
        start_type = [t for s, t in mine if s == r["start_step_id"]]
        if not start_type:
            continue
        cand = [(s, t) for s, t in mine if t == start_type[0] and s >= r["start_step_id"]]
        usage, ids = listed.get("usage"), listed.get("ids", [])
        for s, t in cand:
            keep = {"EXCLUDE": s not in ids, "SPECIFIC": s in ids,
                    "END": bool(ids) and s <= max(ids)}.get(usage, True)
            if keep:
                want.append((int(r["queue_id"]), int(r["process_id"]), s, t))
    got = sorted(tuple(x) for x in history.request_options(spark, root).collect())
    assert got == sorted(options)
    got = sorted(tuple(x) for x in history.effective_steps(spark, root).collect())
    assert got == sorted(want)
