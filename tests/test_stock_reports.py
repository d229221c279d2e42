"""Stock transfers, losses and estimates against plain loops over random small tables."""

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from gridload import schemas
from gridload.functions.text import MONTHS
from gridload.plans import reports

PERIODS = [(2018, 11), (2018, 12), (2019, 1), (2019, 2)]


def _index(year: int, month: str) -> int:
    return year * 12 + MONTHS.index(month.title())


@pytest.fixture(scope="module")
def figures():
    """Stock and consumption of 12 facilities and two drugs, with rows that don't count."""
    draw = random.Random(5)
    facts = []
    for most in (60, 15):
        rows = [(draw.randrange(most), y, draw.choice((str.lower, str.title))(MONTHS[m - 1]), f, d)
                for y, m in PERIODS for f in range(1, 13) for d in (1, 2) if draw.random() < 0.8]
        facts.append(rows + rows[:3] + [(None, 2019, "Jan", 1, 1), (5, 2019, "Jan", None, 1), (5, 2019, "Jan", 1, None), (5, 2019, "Foo", 1, 1)])
    return facts


def _totals(rows):
    sums = defaultdict(int)
    for total, year, month, facility, drug in rows:
        if None not in (total, facility, drug) and month.title() in MONTHS:
            sums[facility, drug, _index(year, month)] += total
    return sums


def test_transfers_match_unit_by_unit(spark, figures):
    stock, used = figures
    places = {f: f % 3 for f in range(1, 12)}  # the last facility has no county
    units = defaultdict(lambda: ([], []))
    usage = _totals(used)
    for (f, d, at), soh in sorted(_totals(stock).items()):
        months = [usage[f, d, at - i] for i in range(3) if (f, d, at - i) in usage]
        if months and f in places:
            enough = 3 * Fraction(sum(months), len(months))
            surplus, needed = units[places[f], d, at]
            surplus += [f] * math.floor(max(0, soh - enough))
            needed += [f] * math.ceil(max(0, enough - soh))
    want = defaultdict(int)
    for (county, d, at), (surplus, needed) in units.items():
        for pair in zip(surplus, needed):
            want[county, d, at // 12, MONTHS[at % 12], *pair] += 1
    frames = [spark.createDataFrame(r, schemas.CONSUMPTION) for r in figures]
    facilities = spark.createDataFrame([(f, "n", "c", f if f < 12 else None) for f in range(1, 13)], schemas.FACILITIES)
    subcounties = spark.createDataFrame([(f, c, "s") for f, c in places.items()], schemas.SUBCOUNTIES)
    got = reports.redistribute_stock(*frames, facilities, subcounties).collect()
    assert len(want) > 20
    assert sorted(map(tuple, got)) == sorted((*k, n) for k, n in want.items())


def test_losses_match_plain_sums(spark, figures):
    stock, used = map(_totals, figures)
    draw = random.Random(6)
    national = [(draw.randrange(90), draw.randrange(90), 1, draw.randrange(90), y, MONTHS[m - 1], d) for y, m in PERIODS for d in (1, 2, 3)]
    del national[3]
    there = {(r[6], _index(*r[4:6])): r for r in national}
    want = []
    for (d, at), (issued, closing, _, received, year, month, _) in there.items():
        if (d, at - 1) in there:
            opening = there[d, at - 1][1]
            arrived = [soh - stock[f, d, at - 1] + used[f, d, at] for (f, drug, when), soh in list(stock.items())
                       if (drug, when) == (d, at) and (f, d, at - 1) in stock and (f, d, at) in used]
            total = sum(arrived) if arrived else None
            want.append((d, year, month, opening, received, issued, closing, opening + received - issued - closing,
                         len(arrived), total, issued - total if arrived else None))
    odd = [(None, 5, 1, 1, 2019, "Jan", 1), (1, 5, 1, 1, 2019, "Jan", None), (1, 5, 1, 1, 2019, "Foo", 1)]
    got = reports.trace_stock_losses(spark.createDataFrame(national + odd, schemas.NATIONAL), *[spark.createDataFrame(r, schemas.CONSUMPTION) for r in figures])
    assert any(r[8] for r in want) and not all(r[8] for r in want)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_estimates_match_plain_loops(spark):
    draw = random.Random(7)
    records = []
    for y, m in PERIODS:
        for f in range(1, 9):
            for d in (1, 2):
                for copy in range(draw.choice((1, 1, 2))):
                    late = draw.choice((-1, 0, 1, 1, 2, 4))
                    at = y * 12 + m - 1 + late
                    records.append((f"f{copy}", dt.datetime(at // 12, at % 12 + 1, draw.randrange(1, 28)), f, d, draw.randrange(50), y, MONTHS[m - 1], f, d))
    firsts = {}
    for r in sorted(records, key=lambda r: (r[1], r[0])):
        firsts.setdefault((r[7], r[8], _index(*r[5:7])), (r[4], r[1].year * 12 + r[1].month - 1))
    delay = {k: max(0, at - k[2]) for k, (_, at) in firsts.items()}
    longest, now = max(delay.values()), max(at for _, at in firsts.values())
    groups = {k[1:] for k in firsts}
    age = {g: max(0, now - g[1]) for g in groups}
    known = {(g, d): sum(total for k, (total, _) in firsts.items() if k[1:] == g and delay[k] <= d) for g in groups for d in range(longest + 1)}
    growth = []
    for d in range(longest):
        before, after = (sum(known[g, x] for g in groups if age[g] > d) for x in (d, d + 1))
        growth.append(after / before if before else 1.0)
    want = {(g[0], g[1] // 12, MONTHS[g[1] % 12], d): (known[g, d], known[g, d] * math.prod(growth[d:]))
            for g in groups for d in range(min(age[g], longest) + 1)}
    df = spark.createDataFrame(records + [("x", dt.datetime(2030, 1, 1), 1, 1, 5, 2019, "Jan", None, 1)],
                               "file string, modified timestamp, row int, col int, total int, period_year int, period_month string, facility_id long, drug_id long")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in reports.nowcast_consumption(df).collect()}
    assert got.keys() == want.keys() and longest > 2
    for k, (total, estimate) in want.items():
        assert got[k] == (total, pytest.approx(estimate))
