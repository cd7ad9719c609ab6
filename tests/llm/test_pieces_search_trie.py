"""Sentence-piece encoding, lexical search and the prefix trie against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortkit.llm import conversation_trie, jobs, lexical_search, piece_bpe

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def best_documents(docs: list[tuple], items: list[tuple], size: int = 10) -> Counter:
    """(item_id, rank, doc_id, score) by scoring every document for every item."""
    terms = lambda t: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = [(k, Counter(terms(t))) for k, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    held = Counter(t for _, c in found for t in c)
    rows = Counter()
    for item, text in items:
        scores = []
        for key, own in found:
            m = 25 + 75 * sum(own.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in terms(text) if own[t])
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        rows.update((item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:size], 1))
    return rows


def trie_nodes(conversations: dict[int, list[tuple]]) -> Counter:
    """Every node of the trie, from the members of each beginning."""
    members = defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        gain = (len(own) - 1) * len(WORD.findall(path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += gain
    digest = lambda keys: hashlib.sha256(",".join(map(str, sorted(keys))).encode()).hexdigest()
    return Counter((min(own), len(p), min(members[p[:-1]]) if p else None, len(own), children[p], leaves[p], saved[p],
                    digest(k for k in own if len(conversations[k]) == len(p))) for p, own in members.items())


def test_pieces_equal_the_library_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    # Made-up texts: markers, runs of spaces, control strings, unusual characters and a word of very many letters.
    texts = [None, "", " ", "  a", "a ", "a  b\n c", "▁a▁▁", "<s> </s> <unk>", "\x00 漢字😀\tﬁ", "The theory", "The theory", "x" * 50_000]
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = piece_bpe.decode(piece_bpe.encode(docs, buckets=3)).collect()
    ids = [[1, *model.encode(t or ""), 2] for t in texts]
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in rows) == Counter(
        (i // 2, np.array(x, "<u4").tobytes(), model.decode(x)) for i, x in enumerate(ids))
    assert piece_bpe.encode(docs.where("doc_id = -1")).count() == 0
    assert {bytes(r.ids) for r in piece_bpe.encode(docs.where("text = ''"), ends=False).collect()} == {b""}


def test_piece_model_with_pieces_across_words_is_refused():
    class Crossing:
        get_piece_size = lambda self: 2
        id_to_piece = lambda self, i: ["▁of", "of▁the"][i]

    with pytest.raises(ValueError, match="crosses"):
        piece_bpe.check_words_are_apart(Crossing())


@pytest.mark.parametrize("cells, keys", [(4_000_000, 1_000_000), (10, 0)])
def test_search_equals_scoring_every_document(spark, monkeypatch, cells, keys):
    monkeypatch.setattr(lexical_search, "ITEM_CELLS", cells)
    monkeypatch.setattr(lexical_search, "BROADCAST_KEYS", keys)
    rng = np.random.default_rng(2)
    words = [f"W{i}é" if i % 3 else f"w{i}" for i in range(300)]
    some = lambda n: "-".join(words[int(i)] for i in np.minimum(rng.zipf(1.3, n), 300) - 1)
    docs = [(i, some(int(rng.integers(1, 200)))) for i in range(400)]
    # Made up: repeated rows and ids, texts without terms, a missing id, ties and one very long text.
    docs += [(5, docs[5][1]), (5, "w0"), (900, None), (901, ""), (902, " ?!"), (None, docs[7][1]), *((1000 + i, "tie W1é") for i in range(30)),
             (2000, some(30_000))]
    items = [(1, docs[3][1]), (2, "TIE tie"), (3, None), (4, "unseen"), (5, some(20)), (6, "w0"), (7, docs[2000 - 2000][1]), (8, ".")]
    table = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, score int")
    found = lexical_search.search(table, spark.createDataFrame([(k, t, "x") for k, t in items], "item_id long, text string, key string"))
    assert Counter(tuple(r) for r in found.collect()) == best_documents(docs, items)


def test_search_of_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    for a, b in ((docs, items), (docs, one), (one.withColumnRenamed("item_id", "doc_id"), items)):
        assert lexical_search.search(a, b).count() == 0


def test_trie_equals_grouping_every_beginning(spark):
    rng = np.random.default_rng(4)
    said = ["", "a b", "c", "\t", "long " * 50]
    conversations = {i: [("user" if d % 2 else "assistant", said[int(rng.integers(0, 3 if i % 3 else 1))]) for d in range(int(rng.integers(1, 7)))]
                     for i in range(300)}
    conversations |= {i: [("system", "the same")] * 3 for i in range(500, 700)}  # copies that span several shards
    conversations |= {1000: [("user", "x")] * 400, 1001: [("us", "erx")], 1002: []}
    rows = [(k, d, r or None, t or None, "clash") for k, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    rows += [(None, 0, "user", "nobody's", "clash")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, words string").repartition(5)
    ids = spark.createDataFrame([(k,) for k in [*conversations, 1002]], "conv_id long")
    assert Counter(tuple(r) for r in conversation_trie.prefix_trie(turns, ids).collect()) == trie_nodes(conversations)
    assert conversation_trie.prefix_trie(turns.where("conv_id = -1")).count() == 0


def test_registered_search_and_pieces_on_unclean_tables(spark, odd_dir):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").select(
        "item_id" if name == "benchmark" else "doc_id", "text").collect()]
    want = best_documents(read("documents"), read("benchmark"))
    assert Counter(tuple(r) for r in jobs.passage_sources(spark, odd_dir).collect()) == want
    texts = Counter((k, hashlib.sha256((t or "").encode()).hexdigest()) for k, t in read("documents"))
    assert Counter((r.doc_id, r.decoded_sha256) for r in jobs.piece_round_trip(spark, odd_dir).collect()) == texts
