"""Tokenizers, page text, repetition, personal data, quality votes and the source mix."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from labsheet.llm.byte_bpe import (SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts, read_ranks,
                                   token_digests)
from labsheet.llm.mixing import MixPlan, mix_sources, mixed_corpus
from labsheet.llm.neighbour_quality import fit_vote, score_texts
from labsheet.llm.page_text import extract_main_text, main_text
from labsheet.llm.personal_data import DisclosureLimits, find_personal_data, generalise_personal_data
from labsheet.llm.repetition import RepetitionLimits, keep_good_documents, measure, quality_measures
from labsheet.llm.token_counts import PieceCounter, count_tokens, read_scores
from labsheet.session import shared_dir
from rows import SCHEMA, corpus, frame


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


RANKS = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
CODEC = BytePairCodec(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("abthein '!\n", max_size=200) | st.text("ab", min_size=40, max_size=400))
def test_codec_equals_library(text):
    ids = CODEC.encode(text)
    assert ids == LIBRARY.encode_ordinary(text)
    assert CODEC.decode(ids) == text.encode()


def test_token_digests(spark):
    rows = corpus()
    text = {r[0]: r[1] or "" for r in rows}
    for r in token_digests(frame(spark, rows)).collect():
        ids = LIBRARY.encode_ordinary(text[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest()


def test_long_pieces():
    """Runs that the split pattern doesn't cut are encoded whole."""
    for text in ("-" * 20_000, "ab" * 8000, "x" * 101, " " * 3000 + "a"):
        assert CODEC.encode(text) == LIBRARY.encode_ordinary(text)


def test_encode_and_decode_columns(spark):
    rows = corpus()
    docs = frame(spark, rows)
    ids = encode_texts(docs, into="rank")
    assert ids.columns == [*(c for c in docs.columns if c != "rank"), "rank"]
    back = decode_ids(ids, "rank").collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in back} == {r[0]: r[1] or "" for r in rows}
    assert all(r["rank"] == LIBRARY.encode_ordinary(r.text or "") for r in back)
    assert encode_texts(spark.createDataFrame([], SCHEMA)).collect() == []


SCORES = read_scores(tokenizer_file("piece_bpe_32k.model"))
LOWEST = min(SCORES.values())
UNIGRAM = Tokenizer(models.Unigram([("<unk>", 0.0), *((f"<0x{i:02X}>", LOWEST) for i in range(256)), *SCORES.items()],
                                   unk_id=0, byte_fallback=True))
UNIGRAM.pre_tokenizer = pre_tokenizers.Metaspace()
COUNTER = PieceCounter(SCORES)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_characters="<", exclude_categories=["Cs"])) | st.text("the aint\n", max_size=120))
def test_counts_equal_library(text):
    assert COUNTER.count(text) == len(UNIGRAM.encode(text, add_special_tokens=False))


def test_count_tokens_of_null_and_empty(spark):
    rows = [(1, None, "", "", 0, "", ""), (2, "", "", "", 0, "", ""), (3, "t", "", "", 0, "", "")]
    assert {r.doc_id: r.n_tokens for r in count_tokens(frame(spark, rows)).collect()} == {1: 0, 2: 0, 3: 1}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=/a>Menu</a></ul></nav>
<div class="cookie-notice">We use cookies, as all do, on this page.</div><div class="sidebar"><p>Side, bar</p></div>
<article><h1>Head &amp; line</h1><p>First <b>bold<br>text</b>,
 with  a <a href="x">link</a>.<p>Short.</p><div class="ad">Buy</div><form><input>Name</form><ul><li>One<li>Two</ul>
<section class="comments"><p>Nice, very nice, a long comment about it all.</p></section></article>
<footer>&copy; Site</footer></body></html>"""


def test_main_text():
    want = "Head & line\nFirst bold text, with a link.\nShort.\nOne\nTwo"
    assert main_text(PAGE) == want
    assert main_text(PAGE.replace("<article>", '<div id="x">').replace("</article>", "</div>")) == want
    assert main_text(PAGE[:PAGE.index("Short")] + "<p cla") == "Head & line\nFirst bold text, with a link."
    assert main_text(None) == main_text("") == main_text("<html><body></body></html>") == ""
    assert main_text("<p>One</p>") == "One"
    assert len(main_text("<div>" * 3000 + "deep, deep text" + "<a title='x" * 3000)) >= 15


@pytest.mark.parametrize("wrapper", ['<div class="wrapper has-sidebar">', '<div class="no-sidebar">', '<form action="/">',
                                     '<div id="main" class="layout-related">', '<div class="ad-free"><div class="comments-open">'])
@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_main_text_inside_a_marked_wrapper(wrapper, heading):
    article = (f"<{heading}>Head</{heading}><p>A first paragraph, as long as any, with words and commas.</p>"
               "<p>And a second one, which goes on, and on, for a while.</p>")
    clutter = ('<div class="sidebar"><p>Side, bar.</p></div><div class="cookie-notice">We use cookies, as all do.</div>'
               f'<div class="comments"><p>{"A comment, longer than the article. " * 9}</p></div>')
    want = "Head\nA first paragraph, as long as any, with words and commas.\nAnd a second one, which goes on, and on, for a while."
    page = f"<body><div>Site</div>{wrapper}{article}{clutter}</div></div></form><footer>End</footer></body>"
    assert main_text(page) == want


def test_extract_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (None, None, None, "x")], "page_id long, url string, html string, text string")
    got = extract_main_text(pages).collect()
    assert [(r.page_id, r.n_chars) for r in got] == [(1, len(main_text(PAGE))), (None, 0)]


def plain_measures(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, seen, dup = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    grams = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    inside = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 5)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(inside)


def test_repetition_measures(spark):
    rows = corpus()
    rng = random.Random(4)
    texts = [r[1] for r in rows] + [rng.choice(["a b c d e\n", "é ü ", "x# "]) * 3 + " ".join(rng.choices("abcd", k=rng.randrange(40)))
                                    for _ in range(60)]
    for text in texts:
        assert measure(text, RepetitionLimits())[:5] == plain_measures(text)
    verdict = {r.doc_id: r for r in quality_measures(frame(spark, rows)).collect()}
    kept = {r.doc_id for r in keep_good_documents(frame(spark, rows)).collect()}
    assert kept == {i for i, r in verdict.items() if r.kept} and not any(r.kept and r.base_failed for r in verdict.values())
    same = next(i for i, t, *_ in rows if t and t.startswith("same same"))
    assert not verdict[same].kept and sum(r.kept for r in verdict.values()) > 60


def test_personal_data(spark):
    # Made-up identifiers; the card number is a well-known test number.
    text = "é mail a.b@mail.example.com or 10.0.0.255, 300.1.1.1; call +1 (017) 555-7713 card 4111 1111 1111 1111 4111"
    good = "card 4111 1111 1111 1111, and 4111 1111 1111 1112"
    rows = [(1, text, "", "", 0, "", ""), (2, good, "", "", 0, "", ""), (3, None, "", "", 0, "", ""), (None, "", "", "", 0, "", ""),
            (4, "7" * 5000 + "a" * 5000, "", "", 0, "", "")]
    found = {r.doc_id: [(s.kind, (r.text or "")[s.start:s.end]) for s in r.spans]
             for r in find_personal_data(frame(spark, rows)).collect()}
    assert found == {1: [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("phone", "+1 (017) 555-7713")],
                     2: [("card", "4111 1111 1111 1111")], 3: [], None: [], 4: []}
    clean = {r.doc_id: r.text for r in generalise_personal_data(frame(spark, rows)).collect()}
    assert clean[2] == "card <card>, and 4111 1111 1111 1112" and clean[3] is None and clean[None] == ""


def test_disclosing_terms(spark):
    """A made-up nickname that only ever stands near one address gives it away; common words and copies don't."""
    rng = random.Random(2)
    filler = [f"word{i}" for i in range(30)]
    rows = [(i, " ".join(rng.choices(filler, k=20)), "", "", 0, "", "") for i in range(60)]
    rows += [(100 + i, " ".join(rng.choices(filler, k=6) + ["Zorro", "writes", "from", "z@mail.example.com"] + rng.choices(filler, k=6)),
              "", "", 0, "", "") for i in range(4)]
    rows += [(200 + i, "writes and from copied text only near q@mail.example.com", "", "", 0, "", "") for i in range(5)]
    rows += [(300 + i, "writes from word1 word2", "", "", 0, "", "") for i in range(20)]
    terms = {r.text[s.start:s.end] for r in find_personal_data(frame(spark, rows), DisclosureLimits()).collect()
             for s in r.spans if s.kind == "term"}
    assert terms == {"Zorro"}


def test_disclosing_terms_are_found_and_marked_anywhere(spark):
    """Made-up letters that name their writer at the top and end with one phone number; other texts only have the name."""
    rng = random.Random(5)
    filler = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(40)]

    def some(n):
        return " ".join(rng.choices(filler, k=n))

    texts = [some(30) for _ in range(80)]
    texts += [f"\tZorro  é {some(40)}\nZorro {some(30)} phone +1 (017) 555-7713" for _ in range(6)]
    texts += [f"{some(12)} Zorro", f"Zorro+1 (017) 555-9999 {some(5)}"]
    rows = [(i, t, "", "", 0, "", "") for i, t in enumerate(texts)]
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.spans if s.kind == "term"]
             for r in find_personal_data(frame(spark, rows + rows[80:81])).collect()}
    assert [found[i].count("Zorro") for i in range(80, 88)] == [2] * 6 + [1, 1]
    assert {t for terms in found.values() for t in terms} == {"Zorro", "phone", "é"}
    clean = {r.doc_id: r.text for r in generalise_personal_data(frame(spark, rows)).collect()}
    assert not any("Zorro" in t for t in clean.values()) and clean[86].endswith(" <term>")


@pytest.mark.parametrize("length", [150, 5000, 60000])
def test_words_near_an_identifier_count_behind_long_words(spark, length):
    """Made-up text that gives one address three times, each time with a long link between it and the same name."""
    links = ["".join(random.Random(i).choices("abcdefgh", k=length)) for i in range(6)]
    text = (" other text" * 8 + " ").join(f"Zorro {links[i]} z@mail.example.com {links[i + 3]} Diego" for i in range(3))
    rows = [(0, text, "", "", 0, "", "")] + [(i, "other text", "", "", 0, "", "") for i in range(1, 30)]
    spans = {r.doc_id: r.spans for r in find_personal_data(frame(spark, rows)).collect()}
    assert [text[s.start:s.end] for s in spans[0] if s.kind == "term"] == ["Zorro", "Diego"] * 3


def test_quality_vote_on_held_out_texts(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(300):
        good = i % 3 > 0
        rows.append((i, " ".join("".join(rng.choices("abcdefgh", k=5)) + ("" if good else "!#$") for _ in range(40)), "", "", 0, "", ""))
        if i < 200:
            labels.append((i, int(good)))
    labels += [(None, 1), (5, None), (9999, 1)]
    docs = frame(spark, rows + [(1000, None, "", "", 0, "", ""), (1001, "", "", "", 0, "", "")])
    vote = fit_vote(docs, spark.createDataFrame(labels, "doc_id long, label int"))
    scores = {r.doc_id: r.score for r in score_texts(docs, vote).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300))
    assert scores[1000] == scores[1001] == pytest.approx(2 / 3, abs=0.02)
    none = fit_vote(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert {r.score for r in score_texts(docs, none).collect()} == {0.5}


def plain_targets(sizes, plan):
    """Water filling by repeated sharing of the excess."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: plan.weights[i % len(plan.weights)] for i, s in enumerate(order)}
    left, open_, target = plan.share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > plan.max_copies * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = plan.max_copies * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix(spark):
    rng = np.random.default_rng(6)
    rows = [(i, None if i % 11 == 0 else f"s{i % 5 if i % 3 else 0}", int(rng.integers(0, 90))) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = MixPlan()
    got = mix_sources(docs, plan).collect()
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    want = plain_targets(sizes, plan)
    assert len(got) == 900 and {r.source for r in got} == set(sizes)
    for source, target in want.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.copies * r.size for r in own) - target) <= 90 and {r.copies for r in own} <= {0, 1, 2}
    assert sorted(mix_sources(docs, plan).collect(), key=lambda r: r.doc_id) == sorted(got, key=lambda r: r.doc_id)
    assert mix_sources(docs.limit(0), plan).collect() == []


def test_mixed_corpus_repeats_documents(spark):
    rows = [(i, "a b c", "xx", f"s{i % 3}", 5, "r", "k") for i in range(90)]
    mixed = mixed_corpus(frame(spark, rows))
    assert mixed.columns == frame(spark, rows).columns and 130 <= mixed.count() <= 140
    assert mixed_corpus(spark.createDataFrame([], SCHEMA)).collect() == []


def test_no_personal_data_stays_behind(spark):
    """A made-up address is looked for in everything under the shared folder."""
    rows = [(i, f"letter {i} of Quillfeather to nobody@secret{i % 2}.example and on", "", "", 0, "", "") for i in range(12)]
    assert find_personal_data(frame(spark, rows)).count() == 12
    shared = shared_dir(spark).removeprefix("file:")
    tables = {folder for folder, _, files in os.walk(shared) for f in files if f.endswith(".parquet")}
    for folder in tables:
        assert not any("secret1.example" in str(r) for r in spark.read.parquet(folder).collect()), folder
