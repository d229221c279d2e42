"""Whitening, web archives and importance resampling against brute force on small
made-up rows, odd ones included."""

import hashlib
import itertools
import math
import re
import zlib

import numpy as np
import pytest

from gridload.llm import importance, runs, web_archive, whitening


def test_merged_runs_are_in_order():
    for k in range(1, 9):
        some = [sorted((i * 37 + j * j) % 50 for j in range(i * 3 % 11)) for i in range(k)]
        assert list(runs.merged([iter(r) for r in some])) == sorted(itertools.chain(*some))


@pytest.mark.parametrize("rows", [[], [(1, "a")], [(i * 7 % 40, f"k{i % 9}" if i % 5 else None) for i in range(300)] + [(3, "same")] * 400])
def test_ranks_match_a_global_sort(spark, monkeypatch, rows):
    monkeypatch.setattr(runs, "SEGMENT_ROWS", 60)
    monkeypatch.setattr(runs, "RUN_ROWS", 50)
    df = spark.createDataFrame(rows, "score long, name string").repartition(5)
    got = sorted(runs.ranked(df, runs.Order(["score", "name"], falling=["score"])).collect(), key=lambda r: r.rank)
    assert [r.rank for r in got] == list(range(1, len(rows) + 1))
    assert [(r.score, r.name) for r in got] == sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1]))


def test_whitening_matches_plain_covariance(spark):
    rng = np.random.default_rng(1)
    mixed = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 3 + 50).astype(np.float32)
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(mixed)]
    rows += [rows[0], (None, mixed[1].tolist(), None)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None] * 3, "x"), (903, [math.nan] * 6, "x"), (904, [math.inf] * 6, "x"), (905, [1.0] * 5, "x")]
    got = whitening.whitening_report(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string"), 4).collect()
    x = np.floor(64 * np.array([r[1] for r in rows], np.float64)).astype(np.int64) + whitening.OFFSET
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * n and all(r.n == n and r.identity_error < 1e-9 for r in got)
    for component in range(1, 5):
        e, v = values[-component], vectors[:, -component]
        rows_of = {r.vec_id: r for r in got if r.component == component}
        want = (x - sums / n) @ v / math.sqrt(e)
        sign = np.sign(want[5] * rows_of[5].whitened)
        for i in range(300):
            assert rows_of[i].whitened * sign == pytest.approx(want[i], abs=1e-8)
            assert rows_of[i].deviation == ((n * x[i] - sums) ** 2).sum()
        assert rows_of[0].explained == pytest.approx(e / values.sum())


def test_cross_products_are_exact():
    rng = np.random.default_rng(2)
    for largest in (1, 90, 1 << 20, whitening.LARGEST):
        x = rng.integers(-largest, largest + 1, (130, 5))
        sums, pairs = whitening.products(x)
        exact = x.astype(object)
        assert (pairs == exact.T @ exact).all() and (sums == exact.sum(axis=0)).all()


def test_few_or_equal_vectors_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0])] * 3, [(1, None)]):
        assert whitening.whitening_report(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_archives_return_every_page(spark):
    long = "<p>" + "ä" * 600
    inner = f"{'x' * 2000}\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n"
    htmls = [long, "short", None, "", long, "short", inner, inner + "\r\n\r\n", inner, "\r\n\r\n", long]
    urls = ["https://www.b.example/x?y#z", None, "http://a.example:8080", "not a url", "http://b.example/x?y", "u\r\nWARC-Type: x"]
    rows = [(i, urls[i % len(urls)], h, "extra") for i, h in enumerate(htmls)]
    rows += [rows[-1], (None, None, long, None), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    got = [tuple(r)[:5] for r in web_archive.archive_report(pages).collect()]
    want = []
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        last = max(p for p, _, h, _ in rows if (h or "") == (html or "") and p is not None)
        again = len(payload) >= 1000 and page_id != last
        want.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", last if again else None))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert web_archive.archive_report(pages.limit(0)).count() == 0


def test_index_holds_histories_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "SEGMENT_ROWS", 10)
    pages = spark.range(90).selectExpr(
        "id as page_id", "concat('http://', if(id % 3 = 0, 'www.', ''), 'h', id % 7, '.example/') as url", "'page' as html",
        "timestamp_seconds(100000 - id * 50) as captured").repartition(4)
    web_archive.write_archives(pages, f"{tmp_path}/archives")
    index = sorted(web_archive.capture_index(spark, f"{tmp_path}/archives").collect(), key=lambda r: r["rank"])
    assert [int(r.page_id) for r in index] == sorted(range(90), key=lambda i: (i % 7, -i))
    assert index[0].url_key == "example,h0)/" and index[0].captured == "1970-01-02T02:36:40.000000Z"


def test_importance_matches_brute_force(spark, monkeypatch, make, odd):
    monkeypatch.setattr(runs, "SEGMENT_ROWS", 40)
    monkeypatch.setattr(importance, "STRETCH", 64)
    texts = [" ".join(f"w{(i * j) % (17 + i % 5)},É{j % 3}" for j in range(i % 40)) for i in range(200)] + [None, "", "- -"]
    target = ["w1 w2 w3 É1 É1", None, "W1"]
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts + target]
    buckets = [[zlib.crc32(w.encode()) % 10000 for w in ws] for ws in words]
    source, like = np.bincount(sum(buckets[:-3], []), minlength=10000), np.bincount(sum(buckets[-3:], []), minlength=10000)
    gain = [math.floor(1000 * math.log((t + 1) * (source.sum() + 10000) / ((s + 1) * (like.sum() + 10000)))) for s, t in zip(source.tolist(), like.tolist())]
    want = {}
    for i, found in enumerate(buckets[:-3]):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    enough = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(enough[: len(enough) // 10], 1):
        want[i][3] = rank
    rows = importance.importance_report(make(texts), spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: list(r[1:]) for r in rows.collect()} == want
    assert importance.importance_report(odd, odd).count() == odd.count()
    assert importance.importance_report(odd.limit(0), odd.limit(0)).count() == 0
    kept = importance.drawn_documents(make(texts), make(target))
    assert kept.count() == len(enough) // 10 and kept.columns == odd.columns
