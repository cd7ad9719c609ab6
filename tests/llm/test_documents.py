"""Document operators against plain Python versions, on small tables with nulls, repeats, ties and odd white space."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortkit.llm import byte_bpe, minhash, packing, quality, substrings, token_files
from cohortkit.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = str.maketrans("0123456789", "ghijklmnop")
BASE = " ".join(f"w{i}" for i in range(60))
# Made-up texts: copies, near copies, a shared passage, repetition, nulls and odd white space.
TEXTS = [(1, BASE), (2, BASE), (3, BASE.replace("w0 ", "changed ")), (4, None), (5, ""), (5, "a b"), (6, " \t\n "),
         (7, "x " * 80), (8, "start " + " ".join(f"w{i}" for i in range(10, 50)) + " end"), (None, "Café  déjà\n\nvu, it's ## 12"),
         (9, "[A] B"), (10, "one\ntwo\none\n\x0bthree <|endoftext|>"), (11, "long " * 9000), (12, BASE)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "host", "clash") for k, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def word_ids():
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [(k, [*model.encode(t or "", add_special_tokens=False).ids, 1]) for k, t in TEXTS]


def test_packing_keeps_every_piece_and_wastes_little(docs, word_ids):
    rows = packing.pack(packing.token_pieces(docs), ["doc_id", "piece"]).collect()
    cut = [(k, i // 4096, i, ids[i:i + 4096]) for k, ids in word_ids for i in range(0, len(ids), 4096)]
    assert Counter(tuple(r)[:5] for r in rows) == Counter((k, p, s, len(x), zlib.crc32(packed(x))) for k, p, s, x in cut)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(places) == -(-sum(len(ids) for _, ids in word_ids) // 4096)


def test_local_search_empties_a_bin_that_best_fit_leaves():
    lengths, capacity = np.array([6, 5, 5, 4, 4, 3, 3]), 10
    bins, space = np.array([0, 1, 2, 0, 1, 2, 3]), np.array([0, 1, 2, 7])
    assert packing.empty_one(lengths, bins, space, capacity)
    assert len(set(bins)) == 3 and max(np.bincount(bins, lengths)) <= capacity


def test_token_files_give_back_ids_in_order(spark, docs, word_ids):
    manifest = token_files.write_token_files(docs, scratch_path(spark, "token-files"), files=3)
    rows = sorted(token_files.read_token_files(spark, manifest).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter((k, packed(ids)) for k, ids in word_ids)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert [r.doc_id or -1 for r in rows] == sorted(k or -1 for k, _ in TEXTS)


@pytest.mark.parametrize("values", [[], [5], [0, 0, 0], [-3, -3, 7, 2**40], list(range(0, 3000, 7))])
def test_elias_fano_access(values):
    sequence = token_files.EliasFano.from_bytes(token_files.EliasFano.build(np.array(values, np.int64)).to_bytes())
    assert sequence.span(0, len(values)).tolist() == values == [sequence[i] for i in range(len(values))]
    for start in range(0, len(values), 97):
        stop = min(start + 250, len(values))
        assert sequence.span(start, stop).tolist() == values[start:stop]


def test_token_files_are_read_in_runs(spark, docs):
    manifest = token_files.write_token_files(docs, scratch_path(spark, "token-runs"), files=1)
    whole, = token_files.read_file(manifest[0]["path"])
    runs = list(token_files.read_file(manifest[0]["path"], group=20))
    assert len(runs) > 2
    assert [k for keys, _, _ in runs for k in keys] == whole[0]
    assert [0, *(int(b) for _, bounds, _ in runs for b in bounds[1:])] == whole[1].tolist()
    assert np.concatenate([ids for *_, ids in runs]).tolist() == whole[2].tolist()


def test_byte_bpe_equals_the_library_and_decodes(docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    model = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    want = Counter((k, packed(model.encode_ordinary(t or "")), (t or "").encode()) for k, t in TEXTS)
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in rows) == want
    for text in ["a  b", "a \n \nb", " a", "a ", "a   ", "   x", "\n\n x"]:
        assert [i for w in byte_bpe.words_of(text) for i in model.encode_ordinary(w)] == model.encode_ordinary(text)


def test_near_duplicates_equal_all_pairs(docs):
    sets = []
    for _, text in TEXTS:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((k for (k, _), h in zip(TEXTS, group) if h == g and k is not None), default=None) for g in group}
    want = Counter((k, len(s), least[g]) for (k, _), s, g in zip(TEXTS, sets, group))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()) == want
    kept = Counter(r.doc_id for r in minhash.without_near_duplicates(docs).collect())
    assert kept[1] == 1 and not kept[2] and not kept[3] and kept[4] == kept[7] == 1 and kept[5] == 2


def test_corpus_keeps_one_of_two_texts_with_a_similarity_above_four_fifths(spark):
    words = [f"v{i}" for i in range(100)]
    other = ["changed" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 shingles are common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]
    assert [minhash.band_width(p) for p in (80, 85)] == [6, 8]


@pytest.mark.parametrize("hot", [10_000, 2])
def test_repeats_equal_counting_every_window(docs, monkeypatch, hot):
    monkeypatch.setattr(substrings, "HOT_ANCHOR", hot)
    words = [(k, WORD.findall(t or "")) for k, t in TEXTS]
    windows = Counter(tuple(w[i:i + 35]) for _, w in words for i in range(len(w) - 34))
    want = Counter()
    for k, w in words:
        gone = {j for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[k, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    rows = substrings.remove_repeats(docs, words_only=True).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in rows) == want


def test_stages_keep_columns_of_any_name(spark, docs):
    names = ["text_key", "copies", "spans", "row_key", "group_key", "lines", "c0"]
    more = docs.drop("n_words").withColumns({name: F.lit("own") for name in names})
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_repeated_passages):
        rows = stage(spark, more, "").collect()
        assert rows and all(r[name] == "own" for r in rows for name in names)
    assert corpus_pipeline.pack_sequences(spark, more, "").count()


@pytest.mark.parametrize("size", [50, 100])
def test_repeats_of_long_windows(spark, size):
    rng = np.random.default_rng(1)
    base = [f"b{i}" for i in range(2 * size)]
    texts = []
    for _ in range(150):  # the same passage, with other words at a few places
        places = set(rng.choice([10, size - 20, size + 60, 2 * size - 10], 2).tolist())
        texts.append([w + "x" * int(rng.integers(1, 12)) if i in places else w for i, w in enumerate(base)])
    windows = Counter(tuple(w[i:i + size]) for w in texts for i in range(len(w) - size + 1))
    want = {k: len({j for i in range(len(w) - size + 1) if windows[tuple(w[i:i + size])] > 1 for j in range(i, i + size)})
            for k, w in enumerate(texts)}
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in substrings.remove_repeats(docs, window=size).collect()} == want


def test_quality_counts_and_boilerplate(spark, docs):
    by_id = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert (by_id[7].n_words, by_id[7].n_repeat_words, by_id[7].kept) == (80, 80, False)
    assert (by_id[10].n_dup_lines, by_id[10].n_symbols, by_id[10].word_chars) == (1, 4, 27)
    assert by_id[9].n_symbols == 0
    assert by_id[1].kept and by_id[12].kept and not by_id[4].kept
    line = " ".join(f"legal{i}x" for i in range(40))
    notice = " ".join(re.sub(r"\d+", lambda m: "abcdefghij"[int(m[0]) % 10] * (1 + int(m[0]) // 10), x) for x in line.split())
    own = lambda i, n: " ".join(hashlib.md5(f"{i} {j}".encode()).hexdigest() for j in range(n))
    rows = [(i, notice + "\n" + own(i, 60), "h") for i in range(8)] + [(9, notice + "\n" + own(9, 12), "h")]
    out = {r.doc_id: r.text for r in quality.clean(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                                   max_documents=5).collect()}
    assert out == {i: own(i, 60) for i in range(8)}


def test_lines_that_different_documents_share_are_found_beside_large_groups_of_copies(spark):
    own = lambda *key, n=10: " ".join(hashlib.md5(f"{key} {j}".encode()).hexdigest().translate(LETTERS) for j in range(n))
    shared = {h: [own(h, "shared", k) for k in range(8)] for h in "ab"}
    rows = [(i, "\n".join(shared["a"][:5] + [own(i, k) for k in range(5)]), "a") for i in range(120)]
    rows += [(200 + i, "\n".join(shared["b"] + [own(i, k) for k in range(3)]), "b") for i in range(120)]
    copied = [own("copied", k) for k in range(9)]
    rows += [(1000 + i, "\n".join(shared["a"][:1] + copied), "a") for i in range(300)]
    near = [own("near", k, n=20) for k in range(9)]
    rows += [(2000 + i, "\n".join(near[:i % 9] + [near[i % 9] + " " + own("edit", i, n=1)] + near[i % 9 + 1:]), "a") for i in range(200)]
    out = {r.doc_id: r.text for r in quality.clean(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    want = {i: "\n".join(own(i, k) for k in range(5)) for i in range(120)}
    want |= {1000 + i: "\n".join(copied) for i in range(300)} | {i: text for i, text, _ in rows if i >= 2000}
    assert out == want  # most of every document of host b is shared


def test_pages_of_mostly_shared_lines_are_rejected_and_near_copies_stay(spark):
    own = lambda *key, n=12: " ".join(hashlib.md5(f"{key} {j}".encode()).hexdigest().translate(LETTERS) for j in range(n))
    rows = []
    for share in (15, 18, 19):  # of 20 lines
        shared = [own(share, "shared", k) for k in range(share)]
        rows += [(1000 * share + i, "\n".join([*shared, *(own(share, i, k) for k in range(20 - share))]), f"h{share}") for i in range(200)]
    near = [own("near", k) for k in range(20)]
    for i in range(200):  # three edited words each
        lines = [line.split() for line in near]
        for e in range(3):
            lines[(i + 7 * e) % 20][(i + e) % 12] = f"edit{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[e]}{'ab'[i // 100]}"
        rows.append((i, "\n".join(map(" ".join, lines)), "h19"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r.doc_id: r.text for r in quality.clean(docs).collect()}
    assert out == {i: text for i, text, _ in rows if i < 1000}


def test_empty_tables(docs):
    none = docs.where("doc_id = -1")
    for out in (packing.pack(packing.token_pieces(none), ["doc_id"]), byte_bpe.encode(none), minhash.near_duplicates(none),
                substrings.remove_repeats(none), quality.clean(none)):
        assert out.count() == 0
    assert token_files.write_token_files(none, scratch_path(docs.sparkSession, "no-files")) == []
