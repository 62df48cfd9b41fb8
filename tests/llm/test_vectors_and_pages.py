"""Operators on embeddings and web pages, against brute force over small tables made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io

import numpy as np
import pyarrow as pa
import pytest

from courierscope.llm import near_vectors
from courierscope.llm.near_vectors import near_vector_components
from courierscope.llm.top_k import top_k_products
from courierscope.llm.url_rules import judge_urls
from courierscope.llm.warc import file_system, read_archives, read_records, write_archives
from courierscope.workspace import new_work_dir


def made_up_vectors() -> list[list[float | None] | None]:
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((8, 24))
    near = [centres[i % 8] + 0.16 * draw.standard_normal(24) for i in range(160)]
    vectors = [v.astype(np.float32).tolist() for v in [*near, *draw.standard_normal((60, 24))]]
    return [*vectors, vectors[3], vectors[3], [2 * x for x in vectors[5]], None, [], [0.0] * 24, [float("nan")] * 24, [None, *vectors[3][1:]], [1.0, float("inf")], [1.0, 2.0], [1.0, 2.1]]


@pytest.mark.parametrize("block", [2048, 8])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    vectors = made_up_vectors()
    n = len(vectors)
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) for v in vectors]
    linked = np.zeros((n, n), bool)
    for i in range(n):
        for j in range(i):
            if usable[i] and usable[j] and len(vectors[i]) == len(vectors[j]):
                a, b = np.array(vectors[i], float), np.array(vectors[j], float)
                linked[i, j] = linked[j, i] = a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95
    label = np.arange(n)
    for _ in range(n):
        label = np.array([min(label[i], *label[linked[i]]) if linked[i].any() else label[i] for i in range(n)])
    rows = near_vector_components(spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, cell string"), 0.95).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in rows) == [(i, linked[i].sum(), label[i], label[i] == i) for i in range(n)]


def test_compared_pairs_grow_slower_than_all_pairs():
    """Four times the vectors give at most six times the pairs, and close ones still meet."""
    draw = np.random.default_rng(8)

    def cells_of(vectors: np.ndarray) -> np.ndarray:
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(vectors))), pa.array(vectors.tolist(), pa.list_(pa.float32()))], names=["vec_id", "embedding"])
        return np.stack([b["cell"].to_numpy() for b in near_vectors.cells(*near_vectors.layout(len(vectors), 0.95))([batch])])

    def pairs(n: int) -> int:
        return sum(int((c * (c - 1) // 2).sum()) for c in (np.unique(t, return_counts=True)[1] for t in cells_of(draw.standard_normal((n, 32)))))

    few, more, many = pairs(500), pairs(2000), pairs(8000)
    assert more <= 6 * few and many <= 6 * more
    one = draw.standard_normal((4000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = draw.standard_normal((4000, 32))
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    two = 0.95 * one + np.sqrt(1 - 0.95**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    found = cells_of(np.concatenate([one, two]))
    assert (found[:, :4000] == found[:, 4000:]).any(axis=0).mean() > 0.998


def test_top_products_match_all_products(spark):
    draw = np.random.default_rng(6)
    vectors = [np.floor(v).astype(int).tolist() for v in 20 * draw.standard_normal((900, 12))]
    vectors += [vectors[7], vectors[7], [0] * 12, None, [None, 1], [1, 2, 3], [3, 2, 1], []]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    rows = top_k_products(df, df.where("vec_id % 100 = 7 or vec_id > 899"), 10).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = {i: v for i, v in enumerate(vectors) if v and None not in v}
    wanted = {}
    for q, a in usable.items():
        if q % 100 == 7 or q > 899:
            products = [(i, int(np.dot(a, b))) for i, b in usable.items() if i != q and len(b) == len(a)]
            wanted[q] = sorted(products, key=lambda x: (-x[1], x[0]))[:10]
    assert got == wanted


def test_urls_follow_their_longest_rule(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("WWW.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("a.net", "/es/x", "allow"), (None, "/", "block"), ("org", "/", "allow"), ("org", "/", "block")]
    hosts = ["com", "example.com", "www.example.com", "a.www.EXAMPLE.com", "myexample.com", "net", "a.net", "b.a.net", "org", "xcom", "", "com.", "com:80"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en/1?x=/es/", "/es/xy#z", "?/en/", "/EN/")] * 3
    urls += [None, "", "example.com/en/", "://example.com/en/://com/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string").repartition(7)
    rows = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        rest = (urls[r.page_id] or "").partition("://")[2]
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].partition("?")[0].partition("#")[0]
        fits = [(len(h + p), v == "block", h.lower() + p, v) for h, p, v in rules if h and f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_archives_give_back_the_pages(spark):
    long = "<p>é</p>" * 40_000
    html = [None, "", "short", "short", "y" * 100, "y" * 100, "z" * 99, "z" * 99, long, long, long, "\r\n\r\n" * 30]
    pages = spark.createDataFrame([(i, "http://a b\r\nx" if i % 2 else None, h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    archives = write_archives(pages.repartition(3), new_work_dir(spark, "archives"))
    rows = {r.page_id: r for r in read_archives(archives).collect()}
    assert set(rows) == set(range(len(html)))
    for i, r in rows.items():
        payload = (html[i] or "").encode()
        first = html.index(html[i])
        revisit = len(payload) >= 100 and first != i
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload
    files, path = file_system(archives.first().archive)
    raw = files.open_input_stream(path, compression=None).read()
    assert gzip.decompress(raw).count(b"WARC/1.1\r\n") == archives.first().records
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(io.BytesIO(raw[:-9])))


def test_empty_tables(spark):
    assert near_vector_components(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).count() == 0
    assert read_archives(write_archives(pages, new_work_dir(spark, "archives"))).count() == 0
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k_products(none, none).count() == 0
