"""Gateway pages, fields, payouts and stuck payments against plain Python over made-up feeds."""

import datetime as dt
import json
import random
import shutil
from decimal import Decimal as D
from finmart.plans import gateway
from finmart.sources.landed import LANDED_SCHEMAS

PAGES = LANDED_SCHEMAS["gateway_pages"]
START = dt.datetime(2025, 3, 1)


def page(fetch_id, records, endpoint="/transaction", number=1, hours=None, in_object=False):
    """``records`` None stands for a throttled fetch."""
    data = {"transactions": records, "meta": {}} if in_object else records
    body = {"status": True, "data": data} if records is not None else {"status": False, "message": "slow down"}
    return fetch_id, endpoint, number, START + dt.timedelta(hours=fetch_id if hours is None else hours), json.dumps(body)


def test_page_runs_equal_a_walk_over_all_pages(spark, monkeypatch):
    monkeypatch.setattr(gateway, "PAGE_RANGE", 7)
    rng = random.Random(2)
    rows = [page(i, None if rng.random() < 0.4 else [{"id": i}] * rng.randrange(2), rng.choice(["/a", "/A"]),
                 rng.choice([*range(-1, 12), *range(20, 30), 55]), in_object=rng.random() < 0.5) for i in range(60)]
    rows += [page(100, [], "/far", 9_000_000_000), page(101, None, "/far", 2), page(102, [], "/none", 0)]
    expected = set()
    for endpoint in {r[1] for r in rows}:
        fetches = {}
        for _, name, number, at, body in rows:
            if name == endpoint and number > 0:
                fetches.setdefault(number, []).append((json.loads(body)["status"], at))
        runs, last = [], 0
        for number in sorted(fetches):
            good, bad = (sum(ok is want for ok, _ in fetches[number]) for want in (True, False))
            state = "missing" if not good else "re-read" if good > 1 else "retried" if bad else "read"
            if number > last + 1:
                runs.append([last + 1, number - 1, "missing", 0, 0, None])
            runs.append([number, number, state, good, bad, max(at for _, at in fetches[number])])
            last = number
        joined = []
        for run in runs:
            if joined and joined[-1][2] == run[2]:
                before = joined[-1]
                joined[-1] = [before[0], run[1], run[2], before[3] + run[3], before[4] + run[4],
                              max((t for t in (before[5], run[5]) if t), default=None)]
            else:
                joined.append(run)
        expected |= {(endpoint, a, b, state, b - a + 1, *rest) for a, b, state, *rest in joined}
    found = gateway.page_gaps(spark.createDataFrame(rows, PAGES)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_payouts_use_up_payments_in_order(spark):
    rng = random.Random(4)
    at = lambda: START + dt.timedelta(days=rng.randrange(5), hours=rng.randrange(3))
    payments = [(i, rng.choice(["success"] * 5 + ["failed"]), f"r{i}", at(), D(rng.randrange(0, 900)) / 100, rng.choice([None, D("0.5")]))
                for i in range(80)]
    payouts = [(f"b{i}", D(rng.randrange(0, 9000)) / 100, at()) for i in range(9)]
    for some in (payouts, payouts[:2], []):
        open_payments = sorted((t, i, a - (f or 0)) for i, s, _, t, a, f in payments if s == "success" and a - (f or 0) > 0)
        open_payouts = sorted((t.date(), i, a) for i, a, t in some if a > 0)
        expected = []
        while open_payments or open_payouts:
            (t, p, net), (day, b, out) = (x[0] if x else (None, None, None) for x in (open_payments, open_payouts))
            covered = min(x for x in (net, out) if x is not None)
            expected.append((b, day, p, p if p is None else f"r{p}", t, covered))
            for side, left in ((open_payments, net), (open_payouts, out)):
                if side:
                    side[0] = (*side[0][:2], left - covered)
                    if left == covered:
                        side.pop(0)
        bank = spark.createDataFrame(some, "id string, amount decimal(18,2), completed_at timestamp_ntz").selectExpr(
            "*", "'successful' status", "'credit' type", "'Paystack payout' narration", "'' account_id", "'' category",
            "'' reference", "0.00BD fee")
        taken = spark.createDataFrame(payments, "id long, status string, reference string, paid_at timestamp_ntz, "
                                      "amount_major decimal(18,2), fees_major decimal(18,2)")
        found = [tuple(r) for r in gateway.payout_coverage(taken, bank).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def copies(*ids_and_states):
    return [{"id": i, "status": s, "reference": f"r{i}", "amount": 100 * i} for i, s in ids_and_states]


# Payment 1 settles in time, 2 too late, 3 never; 4 is due exactly at the last fetch; 5 was settled before it was open.
STUCK = [page(1, copies((1, "pending"), (2, "pending"), (5, "failed")), hours=0),
         page(2, copies((3, "ongoing"), (5, "pending")), hours=10), page(3, copies((4, "pending")), hours=48),
         page(4, copies((1, "success"), (3, "pending")), hours=72), page(5, copies((2, "success"), (6, "Pending")), hours=73),
         page(6, None, hours=120)]
REPORTED = {(2, "r2", D(2), STUCK[0][3]), (3, "r3", D(3), STUCK[1][3])}
