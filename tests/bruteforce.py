"""Plain-Python versions of the jobs, written straight from their definitions.

They share no code with the library: rows are read into Python with pyarrow
and every rule (label parsing, JSON validity, positional alignment, version
choice) is re-implemented with the standard library.  Tests compare the Spark
jobs with these on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

MONTHS = {m: i + 1 for i, m in enumerate("JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split())}
FREQS = ("annuals", "quarterly")
SECTIONS = (
    "balance_sheet",
    "cashflow_statement",
    "income_statement",
    "per_share_data_array",
    "valuation_and_quality",
    "valuation_ratios",
)


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def naive(ts):
    if ts is None:
        return None
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def month_label(s):
    if s is None:
        return None
    m = re.fullmatch(r"([A-Za-z]{3})([0-9]{2})", s.strip())
    if not m or m.group(1).upper() not in MONTHS:
        return None
    yy = int(m.group(2))
    return dt.date(1900 + yy if yy >= 69 else 2000 + yy, MONTHS[m.group(1).upper()], 1)


def year_month(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", s.strip())
    return dt.date(int(m.group(1)), int(m.group(2)), 1) if m else None


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise _Dup()
    return dict(pairs)


def parse_doc(body):
    """(doc or None, reason) -- reason in {ok, empty, unparsable, repeated_key}."""
    if body is None or body.strip() == "":
        return None, "empty"
    try:
        d = json.loads(body, object_pairs_hook=_no_dups)
    except _Dup:
        return None, "repeated_key"
    except ValueError:
        return None, "unparsable"
    if not isinstance(d, dict):
        return None, "unparsable"
    return d, "ok"


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def as_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None


def doc_ticker(key):
    if key is None or not (key.startswith("statements/") and key.endswith(".json")) or len(key) < 16:
        return None
    return key[len("statements/") : -len(".json")]


def valid_docs(store_rows):
    out = {}
    for r in store_rows:
        t = doc_ticker(r["object_key"])
        if t is None:
            continue
        d, why = parse_doc(r["body"])
        if d is not None:
            out[t] = d
    return out


def block(d, f):
    fin = d.get("financials")
    b = fin.get(f) if isinstance(fin, dict) else None
    return b if isinstance(b, dict) else None


def periods(d, f):
    b = block(d, f)
    if b is None:
        return []
    fy, pre = b.get("Fiscal Year"), b.get("Preliminary")
    if not isinstance(fy, list) or not isinstance(pre, list):
        return []
    n = min(len(fy), len(pre))
    return [(i, text(fy[i]), as_int(pre[i])) for i in range(n)]


def explode_periods(base):
    out = []
    for t, d in valid_docs(rows(base, "doc_store")).items():
        for f in FREQS:
            for i, fy, p in periods(d, f):
                out.append((t, f, i, fy, p, year_month(fy)))
    return out


def cells_of(t, d):
    out = []
    for f in FREQS:
        ps = periods(d, f)
        b = block(d, f)
        if not ps:
            continue
        for s in SECTIONS:
            sec = b.get(s)
            if not isinstance(sec, dict):
                continue
            for m, arr in sec.items():
                for i, fy, p in ps:
                    v = text(arr[i]) if isinstance(arr, list) and i < len(arr) else None
                    out.append((t, f, s, i, fy, p, m, v))
    return out


def statement_cells(base):
    out = []
    for t, d in valid_docs(rows(base, "doc_store")).items():
        out.extend(cells_of(t, d))
    return out


def section_keys_all(base):
    c = Counter()
    for d in valid_docs(rows(base, "doc_store")).values():
        for f in FREQS:
            b = block(d, f)
            if b is None:
                continue
            for s in SECTIONS:
                if isinstance(b.get(s), dict):
                    for m in b[s]:
                        c[(f, s, m)] += 1
    return [(*k, n) for k, n in c.items()]


def flatten_section(base, f, s):
    docs = valid_docs(rows(base, "doc_store"))
    names = sorted({m for d in docs.values() if block(d, f) and isinstance(block(d, f).get(s), dict) for m in block(d, f)[s]})
    out = []
    for t, d in docs.items():
        sec = (block(d, f) or {}).get(s)
        for i, fy, p in periods(d, f):
            vals = []
            for m in names:
                arr = sec.get(m) if isinstance(sec, dict) else None
                vals.append(text(arr[i]) if isinstance(arr, list) and i < len(arr) else None)
            out.append((t, fy, p, *vals))
    return names, out


def latest_available(base):
    best = {}
    for r in rows(base, "period_availability"):
        p = month_label(r["period_label"])
        t = r["ticker"]
        if t not in best:
            best[t] = None
        if p is not None and (best[t] is None or p > best[t]):
            best[t] = p
    return best


def latest_loaded(base):
    out = {}
    for t, d in valid_docs(rows(base, "doc_store")).items():
        ps = periods(d, "quarterly")
        if ps:
            dates = [year_month(fy) for _, fy, _ in ps if year_month(fy) is not None]
            out[t] = max(dates) if dates else None
    return out


def stale_detail(base):
    av, lo = latest_available(base), latest_loaded(base)
    out = []
    for t, a in av.items():
        if t is None:
            continue
        lv = lo.get(t)
        if lv is None or (a is not None and a > lv):
            qb = None
            if a is not None and lv is not None:
                qb = ((a.year - lv.year) * 12 + a.month - lv.month) // 3
            out.append((t, a, lv, "never_loaded" if lv is None else "behind", qb))
    return out


def success(r):
    return r["http_status"] == 200 and r["body"] is not None and r["error"] is None


def document_upsert(base):
    best = {}
    for r in rows(base, "doc_store"):
        best[r["object_key"]] = ((naive(r["modified_at"]), 0, -1), (r["object_key"], r["body"], naive(r["modified_at"]), "stored", None))
    for r in rows(base, "doc_fetches"):
        if not success(r):
            continue
        k = "statements/" + r["ticker"] + ".json"
        cand = ((naive(r["requested_at"]), 1, r["request_id"]), (k, r["body"], naive(r["requested_at"]), "fetched", r["request_id"]))
        if k not in best or cand[0] > best[k][0]:
            best[k] = cand
    return [v for _, v in best.values()]


def fetch_outcome_summary(base):
    per = defaultdict(list)
    for r in rows(base, "doc_fetches"):
        per[r["ticker"]].append(r)
    out = []
    for t, rs in per.items():
        last = max(rs, key=lambda r: (naive(r["requested_at"]), r["request_id"]))
        out.append(
            (t, len(rs), sum(success(r) for r in rs), max(naive(r["requested_at"]) for r in rs), last["http_status"], last["error"], success(last))
        )
    return out


def availability_latest_snapshot(base):
    per = defaultdict(list)
    for r in rows(base, "period_availability"):
        per[r["ticker"]].append(r)
    out = []
    for t, rs in per.items():
        L = max(naive(r["load_date"]) for r in rs)
        seen = {(r["period_label"], r["shares_outstanding_eop"]) for r in rs if naive(r["load_date"]) == L}
        out.extend((t, a, b, L) for a, b in seen)
    return out


def shares_outstanding_series(base):
    per = defaultdict(list)
    for r in rows(base, "period_availability"):
        p = month_label(r["period_label"])
        if p is not None:
            per[(r["ticker"], p)].append(r)
    out = []
    for (t, p), rs in per.items():
        L = max(naive(r["load_date"]) for r in rs)
        nums = []
        for r in rs:
            if naive(r["load_date"]) != L or r["shares_outstanding_eop"] is None:
                continue
            s = r["shares_outstanding_eop"].strip().replace(",", "")
            if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
                nums.append(float(s))
        out.append((t, p, max(nums) if nums else None, L))
    return out


def period_first_seen(base):
    per = defaultdict(list)
    for r in rows(base, "period_availability"):
        p = month_label(r["period_label"])
        if p is not None:
            per[(r["ticker"], p)].append(naive(r["load_date"]))
    out = []
    for (t, p), ls in per.items():
        first = min(ls)
        nxt = dt.date(p.year + (p.month == 12), p.month % 12 + 1, 1)
        last_day = nxt - dt.timedelta(days=1)
        out.append((t, p, first, max(ls), len(set(ls)), (first.date() - last_day).days))
    return out


def document_rejects(base):
    docs_rows = rows(base, "doc_store")
    out = []
    for r in docs_rows:
        key, body = r["object_key"], r["body"]
        if doc_ticker(key) is None:
            out.append((key, "bad_key"))
            continue
        d, why = parse_doc(body)
        if d is None:
            out.append((key, why))
            continue
        if any(periods(d, f) for f in FREQS):
            continue
        out.append((key, "error_document" if "error" in d and "financials" not in d else "no_periods"))
    return out


def clean_ticker_universe(base):
    per = defaultdict(list)
    for r in rows(base, "ticker_list"):
        t = r["ticker"]
        if t is None or t.strip() == "":
            continue
        per[t.strip()].append(r["exchange"])
    return [(t, len(ex), len({e for e in ex if e is not None})) for t, ex in per.items()]


def document_scan(base):
    out = []
    for r in rows(base, "doc_store"):
        t = doc_ticker(r["object_key"])
        if t is None:
            continue
        d, _ = parse_doc(r["body"])
        hq = d is not None and isinstance(d.get("financials"), dict) and isinstance(d["financials"].get("quarterly"), dict)
        out.append((t, d is not None, hq, naive(r["modified_at"])))
    return out


def document_profile(base):
    out = []
    for r in rows(base, "doc_store"):
        t = doc_ticker(r["object_key"])
        d, _ = parse_doc(r["body"]) if t is not None else (None, None)
        if d is None:
            continue
        metrics, ragged = 0, False
        for f in FREQS:
            b = block(d, f)
            if b is None:
                continue
            fy = b.get("Fiscal Year")
            for s in SECTIONS:
                sec = b.get(s)
                if not isinstance(sec, dict):
                    continue
                metrics += len(sec)
                for arr in sec.values():
                    if not isinstance(arr, list) or (isinstance(fy, list) and len(arr) != len(fy)):
                        ragged = True
        out.append((t, len(r["body"].encode("utf-8")), len(periods(d, "annuals")), len(periods(d, "quarterly")), metrics, ragged))
    return out


def section_keys_first(base):
    docs = valid_docs(rows(base, "doc_store"))
    if not docs:
        return []
    t = min(docs, key=lambda k: k.encode("utf-8"))
    out = []
    for f in FREQS:
        b = block(docs[t], f)
        if b is None:
            continue
        for s in SECTIONS:
            if isinstance(b.get(s), dict):
                out.extend((f, s, m) for m in b[s])
    return out


def bounded_text_violations(base):
    out = []
    for t, f, s, i, fy, p, m, v in statement_cells(base):
        if v is not None and len(v) > 20:
            out.append(("value", t, f, s, i, m, v, len(v)))
    for t, f, i, fy, p, pm in explode_periods(base):
        if fy is not None and len(fy) > 10:
            out.append(("label", t, f, None, i, None, fy, len(fy)))
    return out


def monthly_quota_usage(base):
    c, failed = Counter(), Counter()
    for r in rows(base, "doc_fetches"):
        m = naive(r["requested_at"]).strftime("%Y-%m")
        c[m] += 1
        failed[m] += not success(r)
    return [(m, n, failed[m], n > 2000) for m, n in c.items()]


def availability_duplicates(base):
    per = defaultdict(Counter)
    for r in rows(base, "period_availability"):
        per[r["ticker"]][(r["period_label"], r["shares_outstanding_eop"], naive(r["load_date"]))] += 1
    out = []
    for t, c in per.items():
        total, distinct = sum(c.values()), len(c)
        if total > distinct:
            out.append((t, total, distinct, total - distinct))
    return out


def parse_month_labels(base):
    labels = {r["period_label"] for r in rows(base, "period_availability") if r["period_label"] is not None}
    return [(lab, month_label(lab)) for lab in labels]


def orphan_documents(base):
    listed = {r["ticker"].strip() for r in rows(base, "ticker_list") if r["ticker"] is not None}
    return [(k, t) for k, t, *_ in [(r["object_key"], doc_ticker(r["object_key"])) for r in rows(base, "doc_store")] if t is not None and t not in listed]


def retry_failed_fetches(base):
    stale = {r[0] for r in stale_detail(base)}
    per = defaultdict(list)
    for r in rows(base, "doc_fetches"):
        if r["ticker"] in stale:
            per[r["ticker"]].append(r)
    out = []
    for t, rs in per.items():
        rs.sort(key=lambda r: (naive(r["requested_at"]), r["request_id"]))
        if success(rs[-1]):
            continue
        k = 0
        for r in reversed(rs):
            if success(r):
                break
            k += 1
        out.append((t, rs[-1]["http_status"], rs[-1]["error"], k))
    return out


def statement_changes(base):
    store = {r["object_key"]: r["body"] for r in rows(base, "doc_store")}
    out = []
    for k, body, _, source, _ in document_upsert(base):
        if source != "fetched" or k not in store:
            continue
        t = doc_ticker(k)
        old, _ = parse_doc(store[k])
        new, _ = parse_doc(body)
        if old is None or new is None:
            continue

        def keyed(d):
            cells = {}
            for f in FREQS:
                labels = Counter(fy for _, fy, _ in periods(d, f))
                for _, ff, s, i, fy, p, m, v in cells_of(t, d):
                    if ff == f and fy is not None and labels[fy] == 1:
                        cells[(f, s, fy, m)] = v
            return cells

        a, b = keyed(old), keyed(new)
        for key in a.keys() | b.keys():
            if key not in b:
                out.append((t, *key, "removed", a[key], None))
            elif key not in a:
                out.append((t, *key, "added", None, b[key]))
            elif a[key] != b[key]:
                out.append((t, *key, "changed", a[key], b[key]))
    return out


def availability_scan(base):
    return [
        (r["ticker"], r["period_label"], r["shares_outstanding_eop"], naive(r["load_date"]), month_label(r["period_label"]))
        for r in rows(base, "period_availability")
    ]


def parse_year_month_labels(base):
    labels = {fy for _, _, _, fy, _, _ in explode_periods(base) if fy is not None}
    return [(label, year_month(label)) for label in labels]


def api_request_urls(base):
    return [(r[0], "https://api.example.net/v1/statements/" + r[0]) for r in stale_detail(base)]


def quota_capped_worklist(base, month="2027-01"):
    used = sum(naive(r["requested_at"]).strftime("%Y-%m") == month for r in rows(base, "doc_fetches"))
    first = sorted(stale_detail(base), key=lambda r: (r[3] != "never_loaded", r[2] or dt.date.min, r[0].encode()))
    return [(r[0], r[3], rank) for rank, r in enumerate(first[: max(0, 2000 - used)], 1)]


def stale_by_sector(base):
    stale = {r[0] for r in stale_detail(base)}
    members = defaultdict(set)
    for r in rows(base, "ticker_list"):
        if r["ticker"] is not None and r["ticker"].strip():
            members[r["sector"]].add(r["ticker"].strip())
    return [(s, len(t), len(t & stale), len(t & stale) / len(t)) for s, t in members.items()]


def preliminary_finalized(base):
    store = {r["object_key"]: r["body"] for r in rows(base, "doc_store")}
    out = []
    for k, body, _, source, _ in document_upsert(base):
        if source != "fetched" or k not in store:
            continue
        old, new = parse_doc(store[k])[0], parse_doc(body)[0]
        if old is None or new is None:
            continue
        for f in FREQS:
            flags = []
            for d in (old, new):
                labels = Counter(fy for _, fy, _ in periods(d, f))
                flags.append({fy: p for _, fy, p in periods(d, f) if fy is not None and labels[fy] == 1})
            out += [(doc_ticker(k), f, fy) for fy, p in flags[0].items() if p == 1 and flags[1].get(fy) == 0]
    return out


def ticker_alias_groups(base):
    docs = [(doc_ticker(r["object_key"]), parse_doc(r["body"])[0]) for r in rows(base, "doc_store")]
    docs = [(t.strip(), d) for t, d in docs if t is not None and t.strip()]
    listed = [r["ticker"] for name in ("ticker_list", "period_availability", "doc_fetches") for r in rows(base, name)]
    group = {t: t for t in [*(t.strip() for t in listed if t is not None and t.strip()), *(t for t, _ in docs)]}
    first_spelling = {}
    pairs = [(t, first_spelling.setdefault(t.upper(), t)) for t in group]
    for t, d in docs:
        company = d.get("company") if d else None
        symbol = company.get("symbol") if isinstance(company, dict) else None
        if isinstance(symbol, str) and symbol.strip() in group:
            pairs.append((t, symbol.strip()))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    sizes = Counter(group.values())
    return [(t, g, sizes[g]) for t, g in group.items()]


def fetch_documents(base):
    """Stale tickers with the newest logged response; a ticker without one gets an error text."""
    newest = {}
    for r in rows(base, "doc_fetches"):
        key = (naive(r["requested_at"]), r["request_id"])
        if r["ticker"] not in newest or key > newest[r["ticker"]][0]:
            newest[r["ticker"]] = key, r
    out = []
    for ticker, *_ in stale_detail(base):
        r = newest[ticker][1] if ticker in newest else {"http_status": None, "body": None, "error": "no stored response"}
        out.append((ticker, r["http_status"], r["body"], r["error"], success(r)))
    return out


def fetch_pages_with_retry(base, attempts=10):
    pages = {}
    for r in rows(base, "ticker_pages"):
        pages.setdefault(r["url"], []).append(r)
    null_first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    out = []
    for ticker in {r["ticker"] for r in rows(base, "ticker_list")} - {None}:
        url = f"https://data.example.net/term/shares/{ticker}/shares-outstanding/".replace(" ", "%20")
        found = sorted(pages.get(url, []), key=lambda r: (naive(r["fetched_at"]), null_first(r["http_status"]), null_first(r["html"])))
        answers = [(r["http_status"], r["html"]) for r in found][:attempts]
        good = next((i for i, (status, html) in enumerate(answers) if status == 200 and html is not None), None)
        if good is not None:
            out.append((ticker, url, good + 1, *answers[good], True))
        else:
            out.append((ticker, url, attempts, *(answers[attempts - 1] if len(answers) >= attempts else (None, None)), False))
    return out


def compact_availability_history(base):
    groups = {}
    for r in rows(base, "period_availability"):
        groups.setdefault((r["ticker"], r["period_label"], r["shares_outstanding_eop"]), set()).add(naive(r["load_date"]))
    return [(*key, t) for key, times in groups.items() for t in {min(times), max(times)}]


def daily_load_cycle(base, scraped):
    """Report per stale ticker; ``scraped`` are today's availability rows."""
    available = latest_available(base)
    for ticker, label, *_ in scraped:
        period = month_label(label)
        available.setdefault(ticker, None)
        if period is not None and (available[ticker] is None or period > available[ticker]):
            available[ticker] = period
    before = latest_loaded(base)
    stale = lambda t, loaded: loaded.get(t) is None or (available[t] is not None and available[t] > loaded[t])
    worklist = {t for t in available if t is not None and stale(t, before)}
    new = {key: (body, source) for key, body, _, source, _ in document_upsert(base)}
    old = {r["object_key"]: r["body"] for r in rows(base, "doc_store")}
    after, replaced = dict(before), set()
    for key, (body, source) in new.items():
        ticker = doc_ticker(key)
        if source == "fetched" and ticker in worklist:
            replaced.add(ticker)
            after.pop(ticker, None)
            doc = parse_doc(body)[0]
            if doc is not None and periods(doc, "quarterly"):
                dates = [year_month(fy) for _, fy, _ in periods(doc, "quarterly") if year_month(fy)]
                after[ticker] = max(dates) if dates else None
    assert old or not before
    return [(t, available[t], before.get(t), after.get(t), t in replaced, stale(t, after)) for t in worklist]
