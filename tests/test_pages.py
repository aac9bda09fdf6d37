"""Landed pages against a plain-Python walk of the paging loop."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from railyard.sources import pages as P
from tests.conftest import tables_dir


def load_pages(scale):
    t = pq.read_table(f"{tables_dir(scale)}/landed_pages.parquet").to_pylist()
    seen = {}
    for r in t:
        seen.setdefault((r["request_id"], r["page_no"]), r)
    return seen


def parse(body):
    try:
        return json.loads(body)
    except (ValueError, TypeError):
        return None


def items_of(doc):
    try:
        item = doc["response"]["body"]["items"]["item"]
    except (KeyError, TypeError):
        return []
    if isinstance(item, list):
        return [(i + 1, x) for i, x in enumerate(item) if isinstance(x, dict)]
    if isinstance(item, dict):
        return [(1, item)]
    return []


def total_of(doc):
    try:
        t = doc["response"]["body"]["totalCount"]
    except (KeyError, TypeError):
        return 0
    if isinstance(t, bool):
        return 0
    if isinstance(t, int):
        return t
    if isinstance(t, str):
        try:
            return int(t)
        except ValueError:
            return 0
    return 0


def request_params(pages):
    """Per fetch: endpoint, run_ymd, trn_no of its first page that carries each."""
    out = {}
    for (rid, pno) in sorted(pages):
        r = pages[(rid, pno)]
        cur = out.setdefault(rid, {"endpoint": None, "run_ymd": None, "trn_no": None})
        for f in ("endpoint", "run_ymd", "trn_no"):
            if cur.get(f) is None and r[f] is not None:
                cur[f] = r[f]
    return out


def walk(pages, cap=10):
    """Kept pages per request: [(page_no, n_items, running, total)], and the ending page."""
    by_req = defaultdict(dict)
    for (rid, pno), r in pages.items():
        by_req[rid][pno] = r
    out = {}
    for rid, pp in by_req.items():
        kept, running, p, ended_at = [], 0, 1, None
        while True:
            r = pp.get(p)
            doc = parse(r["body"]) if r else None
            items = items_of(doc) if r else []
            if not items:
                ended_at = p
                break
            running += len(items)
            total = total_of(doc)
            kept.append((p, len(items), running, total))
            if running >= total or p >= cap:
                break
            p += 1
        out[rid] = (kept, ended_at)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_items(spark, scale):
    pages = load_pages(scale)
    exp = set()
    for (rid, pno), r in pages.items():
        doc = parse(r["body"])
        for pos, it in items_of(doc):
            exp.add((rid, pno, pos, it.get("run_ymd"), it.get("trn_no"),
                     json.dumps(it, sort_keys=True, ensure_ascii=False)))
    got = set()
    for r in P.run_page_items(spark, tables_dir(scale)).collect():
        item = json.loads(r.item_json)
        got.add((r.request_id, r.page_no, r.item_pos, r.run_ymd, r.trn_no,
                 json.dumps(item, sort_keys=True, ensure_ascii=False)))
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_assemble_pages(spark, scale):
    kept = walk(load_pages(scale))
    exp = {(rid, p, n, run, tot) for rid, (ks, _) in kept.items() for p, n, run, tot in ks}
    got = {tuple(r) for r in P.run_assemble_pages(spark, tables_dir(scale)).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_audit(spark, scale):
    pages = load_pages(scale)
    walked = walk(pages)
    got = {r.request_id: r for r in P.run_page_audit(spark, tables_dir(scale)).collect()}
    assert set(got) == set(walked)
    for rid, (ks, ended_at) in walked.items():
        g = got[rid]
        rows = ks[-1][2] if ks else 0
        total = ks[-1][3] if ks else None
        assert g.pages_kept == len(ks)
        assert g.rows_collected == rows
        assert g.total_count == total
        assert g.pages_landed == len({p for (r, p) in pages if r == rid})
        assert g.cap_hit == (len(ks) == 10 and total is not None and rows < total)
        assert g.short == (total is not None and rows < total)
        if ended_at is None:
            assert g.end_msg is None
        else:
            r = pages.get((rid, ended_at))
            doc = parse(r["body"]) if r else None
            try:
                msg = doc["response"]["header"]["resultMsg"]
            except (KeyError, TypeError):
                msg = None
            assert g.end_msg == (msg if isinstance(msg, str) else "알수없음")


def _latest(pages, walked, endpoint, key):
    params = request_params(pages)
    best = {}
    for rid, (ks, _) in walked.items():
        p1 = pages.get((rid, 1))
        if not ks or params[rid]["endpoint"] != endpoint:
            continue
        k = key(params[rid])
        cand = (p1["fetched_at"], rid)
        if k not in best or cand > best[k]:
            best[k] = cand
    return {rid for _, rid in best.values()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stop_ingest(spark, scale):
    pages = load_pages(scale)
    walked = walk(pages)
    chosen = _latest(pages, walked, "runInfo", lambda r: (r["run_ymd"], r["trn_no"]))
    exp = set()
    params = request_params(pages)
    for rid in chosen:
        seq = 0
        for p, _, _, _ in walked[rid][0]:
            r = pages[(rid, p)]
            for _, it in items_of(parse(r["body"])):
                seq += 1
                exp.add((params[rid]["run_ymd"], params[rid]["trn_no"], seq) + tuple(
                    None if it.get(f) is None else str(it.get(f)) for f in P.STOP_ITEM_FIELDS))
    got = {tuple(r) for r in P.run_stop_ingest(spark, tables_dir(scale)).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_plan_ingest(spark, scale):
    pages = load_pages(scale)
    walked = walk(pages)
    chosen = _latest(pages, walked, "runPlan", lambda r: r["run_ymd"])
    exp = set()
    for rid in chosen:
        for p, _, _, _ in walked[rid][0]:
            for pos, it in items_of(parse(pages[(rid, p)]["body"])):
                exp.add((rid, p, pos, (p - 1) * 100000 + pos) + tuple(
                    None if it.get(f) is None else str(it.get(f)) for f in P.PLAN_ITEM_FIELDS))
    got = {tuple(r) for r in P.run_plan_ingest(spark, tables_dir(scale)).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", ["assemble_pages", "page_audit", "stop_ingest", "plan_ingest"])
def test_pages_match_duckdb_sql(spark, duck_for, scale, name):
    from tests.duckdb_check import compare
    fn = getattr(P, f"run_{name}")
    sql = getattr(P, f"{name.upper()}_SQL")
    compare(fn(spark, tables_dir(scale)), duck_for(scale), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_items_match_duckdb_sql(spark, duck_for, scale):
    from tests.duckdb_check import compare
    compare(P.run_page_items(spark, tables_dir(scale)), duck_for(scale), P.PAGE_ITEMS_SQL)
