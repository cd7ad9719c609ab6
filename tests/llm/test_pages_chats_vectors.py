"""Page, chat and vector operators: round trips, planted structure and all-pairs comparison."""

from __future__ import annotations

import base64
import hashlib
import time

import numpy as np
import pytest

from cohortkit.llm import chat, jobs, main_text, vector_graph, warc
from cohortkit.session import scratch_path


def test_archives_round_trip(spark):
    pages = [(3, "http://a/ü", "<p>é</p>" * 900), (1, "http://b", "<p>é</p>" * 900), (2, None, None), (None, "x\r\ny", "z"), (4, "u", "")]
    folder = scratch_path(spark, "warc")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r.record_id: r for r in warc.read_warc(spark, folder).collect()}
    assert len(rows) == 5
    assert (rows["urn:page:3"].record_type, rows["urn:page:3"].refers_to, rows["urn:page:3"].payload) == ("revisit", "urn:page:1", None)
    assert rows["urn:page:1"].payload.decode() == pages[0][2] and rows["urn:page:3"].payload_bytes == 8100
    assert rows["urn:page:"].payload_digest == base64.b32encode(hashlib.sha1(b"z").digest()).decode()
    some = warc.read_warc(spark, folder, ["record_type", "record_id"]).where("record_type = 'revisit'")
    assert {r.record_id for r in some.collect()} == {"urn:page:3", "urn:page:4"}


def test_archives_left_by_failed_tasks_are_not_read(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"<p>{i % 7}</p>") for i in range(10)], "page_id long, url string, html string")
    folder = scratch_path(spark, "warc")
    files = warc.write_warc(pages, folder)
    with open(files[0], "rb") as f:
        data = f.read()
    for name, kept in (("copy", data), ("half", data[:len(data) // 2])):  # as a repeated and a lost task leave them
        with open(f"{folder}/pages-{name}.warc.gz", "wb") as f:
            f.write(kept)
    rows = warc.read_warc(spark, folder, ["record_id", "payload_digest"], files, check=True).collect()
    assert sorted(r.record_id for r in rows) == [f"urn:page:{i}" for i in range(10)]


def test_damaged_payloads_are_an_error(spark):
    folder = scratch_path(spark, "warc")
    with open(warc.write_warc(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), folder)[0], "wb") as f:
        f.write(warc.gzip_member(warc.record("response", "urn:page:1", "u", None, b"text").replace(b"\r\n\r\ntext", b"\r\n\r\ntaxt")))
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_warc(spark, folder, ["record_id"], check=True).collect()
    assert warc.read_warc(spark, folder, ["record_id"]).count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archived_pages_equal_the_table(spark, data_dir, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{data_dir}/{folder}/pages.parquet").collect()]
    first = {}
    for key, payload in sorted(pages, key=lambda p: p[0]):
        first.setdefault(payload, key)
    digest = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    want = sorted((k, len(b), digest(b), "response" if first[b] == k else "revisit", None if first[b] == k else first[b]) for k, b in pages)
    assert sorted(tuple(r) for r in jobs.archived_pages(spark, f"{data_dir}/{folder}").collect()) == want


def test_chats_come_back_with_their_loss_text(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_ROWS", 3)
    # Made up: texts and a role that imitate control strings.
    odd = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user<|im_sep|>", "<\\|im_end|> \\ <\\\\s>", None, "é\n"]
    turns = [(c, t, "assistant" if t % 2 else "us<|im_sep|>er", odd[(c + t) % 5]) for c in (1, 2) for t in range(7)] + [(None, None, None, None)]
    parts = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    for c in (1, 2, None):
        own = sorted((p for p in parts if p.conv_id == c), key=lambda p: p.part)
        assert [t for p in own for t in chat.read_turns(p.text)] == [(r or "", t or "") for k, _, r, t in turns if k == c]
        loss = [chat.unescape(p.text[a:b]) for p in own for a, b in zip(p.loss[::2], p.loss[1::2])]
        assert loss == [t or "" for k, _, r, t in turns if k == c and r == "assistant"]


def test_main_text_leaves_out_boilerplate():
    # A made-up page with unclosed elements and parts that aren't the article.
    page = """<html><head><title>T</title><style>p{}</style><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies on this long site, accept them.</div>
    <article><h1>Head &amp; line</h1><p>First <b>bold</b>
    words.<br>More<p>Second&nbsp;one<form><input> Sign up</form><ul><li>x<li>y</ul>
    <section id=comments><p>Reader says a lot of things here</section></article><aside>Related</aside><footer>&copy; me</footer>"""
    assert main_text.main_text(page) == "Head & line\nFirst bold words. More\nSecond one\nx\ny"
    plain = "<body><div><a href=/>one</a> <a href=/>two</a></div><div><p>" + "word " * 50 + "</p><p>" + "text " * 40 + "</p></div>"
    assert main_text.main_text(plain) == ("word " * 50).strip() + "\n" + ("text " * 40).strip()
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p>") == ""
    assert main_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_main_text_keeps_dense_text_whatever_its_name():
    # Made-up pages.
    first, second = ("word " * 60).strip(), ("text " * 50).strip()
    page = f"""<body><article class="sponsored"><div class="elementor-widget"><h1>Head</h1></div>
    <div class="elementor-widget-container"><p>{first}</p></div><div class="notice"><p>{second}</p></div>
    <div class="related"><a href=/>Other page</a></div><div id="comments"><p>{"reply " * 30}</p></div></article>"""
    assert main_text.main_text(page) == f"Head\n{first}\n{second}"
    lead, body = ("lead " * 50).strip(), [("body " * 200).strip()] * 5
    plain = f"<body><h1>A short heading</h1><p>{lead}</p><div><a href=/>one</a></div><div>" + "".join(f"<p>{b}</p>" for b in body) + "</div>"
    assert main_text.main_text(plain) == "\n".join(["A short heading", lead, *body])


def test_main_text_leaves_out_comments_longer_than_the_article():
    # Made-up pages.
    article = "<h1>Head</h1>" + "".join(f"<p>{('word%d ' % i) * 12}</p>" for i in range(3))
    want = "\n".join(["Head", *((("word%d " % i) * 12).strip() for i in range(3))])
    said = "".join(f"<p>{'reply ' * 40}</p>" for _ in range(20))
    for wrap in ("<article>{}{}</article>", "<div>{}</div>{}", "<main>{}{}</main>"):
        for part in ('<div class="comments">{}</div>', '<div class="replies">{}</div>', '<ol class="responses"><li>{}</ol>',
                     '<div class="adsbygoogle">{}</div>'):
            assert main_text.main_text("<body>" + wrap.format(article, part.format(said))) == want
    assert "reply" in main_text.main_text(f'<body><div class="comments">{said}</div>')


def test_main_text_leaves_out_what_stands_beside_it():
    # A made-up page without an article element, and one with sections that aren't part of the article.
    text = [(f"sentence{i} " * 30).strip() for i in range(5)]
    body = "<h1>Head</h1>" + "".join(f"<p>{t}</p>" for t in text)
    page = f"""<body><div><p>Free shipping on all orders over 50.</p></div><div><div>{body}</div></div>
    <div><h3>About this blog</h3><p>{"I write about many things that I like. " * 4}</p></div><p>&copy; 2024 Someone</p></body>"""
    assert main_text.main_text(page) == "\n".join(["Head", *text])
    page = f"""<body><main>{body}<section><h2>More stories</h2><ul><li><a href=/>Another story to read</a><li><a href=/>One more</a></ul>
    </section><div class="author-bio"><p>Somebody writes here since last year.</p></div></main></body>"""
    assert main_text.main_text(page) == "\n".join(["Head", *text])


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<x-y>", "<a title='", "<p><b>", "<li>", "</p>", "<!--", "<div class=widget>", "< ", "<td>"])
def test_main_text_of_a_long_broken_page_takes_seconds(piece):
    start = time.process_time()
    main_text.main_text("<p>" + "text " * 50 + "</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 30


@pytest.mark.parametrize("fan, cluster", [(1_000, 400), (12, 20)])
def test_vector_links_equal_all_pairs(spark, monkeypatch, fan, cluster):
    monkeypatch.setattr(vector_graph, "FAN", fan)
    monkeypatch.setattr(vector_graph, "CLUSTER_VECTORS", cluster)
    monkeypatch.setattr(vector_graph, "TASK_VECTORS", 5 * cluster)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    x = np.concatenate([c + 0.08 * rng.normal(size=(40, 16)) for c in centres] + [rng.normal(size=(300, 16))])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(9000, x[0].tolist(), 0), (9000, x[0].tolist(), 0), (9001, None, 0), (9002, [0.0] * 16, 0),
             (9003, [float("nan")] * 16, 0), (9004, x[0].tolist(), None), (9005, [1.0], 0), (9006, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = vector_graph.near_vectors(table)
    assert vector_graph.audit_recall(table, got, every=1) >= (0.99 if cluster == 400 else 0.9)
    found = {r.vec_id: r for r in got.collect()}
    unit = np.float32(x).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    near_first = int(near[0].sum()) - 1 + 2
    assert found[0].n_links == near_first == found[9000].n_links and found[9000].component_id == 0
    assert all(found[i].n_links <= near[i].sum() + 1 for i in range(1, len(x)))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(9001, 9007))


def test_links_of_a_group_larger_than_many_clusters(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=64) + 0.22 * rng.normal(size=(10_500, 64))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    got = vector_graph.near_vectors(table).cache()
    assert vector_graph.audit_recall(table, got, every=50) >= 0.99
    unit = np.float32(x).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = {i: int((unit @ unit[i] >= 0.93).sum()) - 1 for i in range(0, len(x), 50)}
    assert all(r.n_links <= want[r.vec_id] for r in got.where("vec_id % 50 = 0").collect())
