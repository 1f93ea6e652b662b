"""Near copies, repeated passages and near vectors against brute-force versions."""

import numpy as np
import pytest

from labsheet.llm.components import connected_components
from labsheet.llm.near_copies import CopyRules, drop_near_copies, group_near_copies, overlapping
from labsheet.llm.repeated_passages import PassageRules, remove_repeated_passages
from labsheet.llm.vector_copies import CapFilters, group_near_vectors
from labsheet.llm.word_index import WordIndex
from rows import SCHEMA, VECTORS, components, corpus, frame, similar_pairs


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def shingles(text):
    w = ascii_lower(text or "").encode().split()
    return {tuple(w)} if 0 < len(w) < 5 else {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


@pytest.mark.parametrize("rules", [CopyRules(), CopyRules(block_shingles=900, region_rows=6)])
def test_near_copies_equal_brute_force(spark, rules):
    rows = corpus()
    sets = {r[0]: shingles(r[1]) for r in rows}
    least = components(sets, list(similar_pairs(sets, 85)))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_copies(frame(spark, rows), rules).collect()}
    assert got == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert len(set(least.values())) < len(sets) - 10


def test_near_copies_of_odd_tables(spark):
    assert group_near_copies(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c", "", "", 0, "", ""), (4, "a b c", "", "", 0, "", ""), (4, "a b c", "", "", 0, "", "")]
    got = group_near_copies(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (4, 4, True), (4, 4, True)]
    assert drop_near_copies(frame(spark, rows)).columns == frame(spark, rows).columns


def test_links_connect_what_is_similar():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.choice(60, rng.integers(20, 50), replace=False)).astype(np.uint64) for _ in range(80)]
    named = {i: set(s.tolist()) for i, s in enumerate(sets)}
    assert components(named, list(overlapping(sets, 55))) == components(named, list(similar_pairs(named, 55)))


def removed_by_brute_force(rows, window):
    first, kept = {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        w = (text or "").encode().split()
        gone = set()
        for i in range(len(w) - window + 1):
            if first.setdefault(tuple(w[i:i + window]), doc_id) < doc_id:
                gone.update(range(i, i + window))
        kept[doc_id] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return kept


@pytest.mark.parametrize("rules", [PassageRules(), PassageRules(window=20, anchor=6, index_words=500)])
def test_repeated_passages_equal_brute_force(spark, rules):
    rows = corpus(2)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(frame(spark, rows), rules).collect()}
    want = removed_by_brute_force(rows, rules.window)
    assert got == want
    assert sum(w[1] for w in want.values()) > 500


def test_repeated_passages_of_odd_tables(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
    text = " ".join(map(str, range(60)))
    rows = [(None, text, "", "", 0, "", ""), (1, text, "", "", 0, "", ""), (1, text, "", "", 0, "", ""), (2, text, "", "", 0, "", "")]
    got = remove_repeated_passages(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 60)]


@pytest.mark.parametrize("rules", [PassageRules(), PassageRules(index_words=60)])
def test_rows_that_share_an_id_are_cut_by_their_own_text(spark, rules):
    notice, own, other = (" ".join(f"{name}{i}" for i in range(130)) for name in ("notice", "own", "other"))
    texts = [(1, notice), (2, f"{own} {notice}"), (2, f"{notice} {other}"), (2, f"{other} {own}"), (3, other), (3, own)]
    got = remove_repeated_passages(frame(spark, [(i, t, "", "", 0, "", "") for i, t in texts]), rules).collect()
    want = [(1, 130, 0, notice), (2, 260, 130, other), (2, 260, 130, own), (2, 260, 0, f"{other} {own}"),
            (3, 130, 130, ""), (3, 130, 130, "")]
    assert sorted(map(tuple, got)) == sorted(want)


def test_index_counts_every_pattern():
    rng = np.random.default_rng(5)
    symbols = rng.integers(1, 5, 400)
    index = WordIndex(np.append(symbols, 0), 8)
    text = symbols.tolist()
    for _ in range(200):
        pattern = rng.integers(1, 5, rng.integers(1, 8))
        low, high = np.array([0]), np.array([401])
        for s in pattern[::-1]:
            low, high = index.extend(np.array([s]), low, high)
        count = sum(text[i:i + len(pattern)] == pattern.tolist() for i in range(400))
        assert max(0, int(high[0] - low[0])) == count


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((12, 64))
    vectors = [centres[i % 12] + rng.standard_normal(64) * rng.choice([0.05, 0.3, 2.0]) for i in range(260)]
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 12 > 5), "k") for i, v in enumerate(vectors)]
    rows += [(300, rows[5][1], rows[5][2], "k"), (301, rows[5][1], None, "k"), (302, None, 1, "k"), (303, [], 1, "k"),
             (304, [0.0] * 64, 1, "k"), (305, [float("nan")] * 64, 1, "k"), (306, [None] + [1.0] * 63, 1, "k"),
             (307, [1.0, 2.0], 1, "k"), (308, [2.0, 4.0], 1, "k"), (309, [float("inf")] * 64, 0, "k")]
    usable = {i: np.array(v) for i, v, label, _ in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    label = {r[0]: r[2] for r in rows}
    links = [(a, b) for a in usable for b in usable if a < b and label[a] == label[b] and len(usable[a]) == len(usable[b])
             and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.93]
    least = components([r[0] for r in rows], links)
    want = {i: (sum(i in link for link in links), least[i], least[i] == i) for i in least}
    frame_ = spark.createDataFrame(rows, VECTORS)
    for filters in (CapFilters(), CapFilters(block_rows=8)):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in group_near_vectors(frame_, filters).collect()}
        assert got == want
    assert len(links) > 500
    assert group_near_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (5, 5), (None, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
