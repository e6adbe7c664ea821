"""Corpus jobs against plain Python versions, on small documents made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marketspark.llm import (
    bpe,
    decontaminate,
    html_text,
    language_model,
    line_dedup,
    ngram_join,
    quality_model,
    quality_rules,
    warc,
    word_pieces,
)
from marketspark.llm.words import shingles, split_words
from marketspark.session import new_output_dir

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string"


def words(text, lower=True):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER) if lower else text)


@pytest.fixture(scope="module")
def texts():
    """Near copies in groups, a shared passage, repeated rows of text, and odd texts."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(2000)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One  TWO\n"), (5, "a b c d e"), (6, "A b c d e")]
    for _ in range(15):
        base = [pick.choice(vocabulary) for _ in range(pick.randrange(8, 150))]
        for _ in range(pick.randrange(1, 12)):
            own = list(base)
            for _ in range(pick.randrange(0, 1 + len(own) // 35)):
                own[pick.randrange(len(own))] = pick.choice(vocabulary)
            if pick.random() < 0.4:
                own.append("\nthis passage stands in very many of the documents here\n")
            rows.append((10 + len(rows) * 7 % 5003, " ".join(own)))
    return rows


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_near_copies_equal_all_pairs(spark, texts):
    # Texts that begin alike: the longest is near the second one but not the shortest.
    nested = [
        (20000 + 3 * i + k, " ".join(f"v{i}x{j}" for j in range(n))) for i in range(60) for k, n in enumerate((104, 105, 138))
    ]
    texts, sets = texts + nested, {}
    for doc, text in texts:
        w = words(text)
        sets[doc] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    found = ngram_join.near_copies(spark.createDataFrame(texts, DOCS)).collect()
    assert sorted(map(tuple, found)) == sorted((d, len(s), find(d)) for d, s in sets.items())


def test_sets_that_meet_often_are_compared_once(spark):
    rng = np.random.default_rng(5)
    shared = rng.integers(0, 2**63, 2500, np.uint64)
    # Made up: long sets that share most shingles, and one that has nothing in common with them.
    sets = [np.unique(np.r_[shared, rng.integers(0, 2**63, 500, np.uint64)]) for _ in range(6)]
    sets.append(np.unique(rng.integers(0, 2**63, 3000, np.uint64)))
    signed = [(i, ngram_join._bitmap(x, 1, ngram_join.BITS)) for i, x in enumerate(sets)]
    # Sets 0 to 5 meet at 30 shingles, all but one of them at 30 more, and the last with all others at one.
    meetings = [(s, 0, 3000, i, 3000) for s in range(60) for i in range(1, 6 - s // 30)]
    meetings += [(60, 0, 3000, i, 3000) for i in range(1, 7)]
    met = spark.createDataFrame(meetings, "shingle long, leader long, leader_n long, member long, member_n long")
    kept = ngram_join._distinct_meetings(met)
    kept = kept.select("shingle", "shingles").distinct().collect()
    assert sorted(map(tuple, kept)) == [(0, 30), (30, 30), (60, 1)]
    labels = spark.createDataFrame([], "node long, root long")
    own = ngram_join._unconnected(met, labels, spark.createDataFrame(signed, "set_id long, bits binary"), None)
    found = [(r.a, r.b) for r in own.collect()]
    assert sorted(found) == [(a, b) for a in range(6) for b in range(a + 1, 6)]


def test_lines_are_kept_in_the_first_document(spark, texts):
    rows = texts + [(6001, "ééééééééé"), (6002, "ééééééééé"), (6003, "éééééééééé\r"), (6004, " éééééééééé"), (None, "a b c d e f")]
    holders = defaultdict(set)

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                holders[key(line)].add(doc)
    expected = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        expected.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = map(tuple, line_dedup.line_dedup_digests(spark.createDataFrame(rows, DOCS)).collect())
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_tokens_equal_the_library(vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    library, own = tokenizers.Tokenizer.from_str(vocabulary), bpe.ByteBpe(vocabulary)
    pick = random.Random(1)
    rows = ["".join(pick.choice(" \n\t'sdlmtreAbé½9漢!\x1c\x85\xa0   ") for _ in range(pick.randrange(40))) for _ in range(3000)]
    rows += ["", "a <|endoftext|> b", "\n <|endoftext|>", "ab" * 3000, "  x   y "]
    ids = own.encode(pa.array([*rows, None]))
    assert ids.to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in rows] + [[]]
    assert own.decode(ids).to_pylist() == [*rows, ""]


def test_piece_counts_equal_greedy_splitting():
    pick = random.Random(3)

    def greedy(word, pieces):
        count = 0
        while word:
            longest = max((len(p) for p in pieces if word.startswith(p)), default=0)
            if not longest:
                return 1
            word, count = word[longest:], count + 1
        return count

    for _ in range(100):
        pieces = {bytes(pick.choice(b"abc") for _ in range(pick.randrange(1, 6))) for _ in range(8)}
        tried = [bytes(pick.choice(b"abcabcd") for _ in range(pick.randrange(14))) for _ in range(40)]
        assert word_pieces.PieceCounter(sorted(pieces)).count(tried).tolist() == [greedy(w, pieces) for w in tried]


def test_base_scores_equal_direct_sums(spark, texts):
    scored = language_model.score_texts(spark.createDataFrame(texts, DOCS), "doc_id % 10 = 0").collect()
    tokens = {doc: [*words(text), "\n"] for doc, text in texts}
    counts = Counter(w for doc, own in tokens.items() if doc % 10 for w in own)
    total = sum(counts.values())
    assert len(scored) == len(texts)
    for row in scored:
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id % 10 == 0, len(own), total)
        assert row.n_known == sum(counts[w] > 0 for w in own)
        assert row.base_score == pytest.approx(base) and row.score < 0


def plain_score(text, contexts):
    """The log10 probability of a text's bytes, from symbol counts by context, with escapes and exclusion."""
    data, result = b"\n" * 5 + " ".join(words(text)).encode() + b"\n", 0.0
    for i in range(5, len(data)):
        excluded = set()
        for order in range(5, -1, -1):
            counts = contexts.get(data[i - order : i])
            if counts is None:
                continue
            left = {symbol: n for symbol, n in counts.items() if symbol not in excluded}
            total = sum(left.values())
            if data[i] in left:
                result += math.log10((left[data[i]] - 0.5) / total)
                break
            if left:
                result += math.log10(len(left) / 2 / total)
            excluded = set(counts)
        else:
            result -= math.log10(256 - len(excluded))
    return result


def test_scores_equal_a_plain_model(spark, texts):
    rows = texts[:60] + [(9000, texts[20][1]), (None, "never learnt"), (9010, "\x01 漢字 zz")]
    contexts = defaultdict(Counter)
    for doc, text in rows:
        data = b"\n" * 5 + " ".join(words(text)).encode() + b"\n"
        for i in range(5, len(data)):
            for order in range(6):
                if doc is not None and doc % 10:
                    contexts[data[i - order : i]][data[i]] += 1
    docs = spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", score int").repartition(3)
    scored = {r.doc_id: r.score for r in language_model.score_texts(docs, "doc_id % 10 = 0").collect()}
    assert len(scored) == len(rows)
    for doc, text in rows:
        assert scored[doc] == pytest.approx(plain_score(text, contexts), rel=1e-5)
    assert language_model.score_texts(docs.limit(0), "doc_id % 10 = 0").count() == 0


def test_word_order_counts(spark):
    pick = random.Random(8)
    sentence = "the cat sat on a mat while rain fell over the quiet town and nobody went out"
    shuffled = sentence.split()
    pick.shuffle(shuffled)
    rows = [(i, sentence) for i in range(1, 9)] + [(10, sentence), (20, " ".join(shuffled))]
    scored = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(rows, DOCS), "doc_id % 10 = 0").collect()}
    assert scored[20] < 2 * scored[10] < 0


def test_rule_facts_equal_direct_counts(spark, texts):
    rows = texts + [(7001, " \x0b a b c d e f a b c d e f x\r\n"), (7002, "a a a a a a a\n\n \nf"), (7003, "x\n y\nx\n#<>")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], f"{DOCS}, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = {r.doc_id: tuple(r)[1:7] for r in quality_rules.judge_quality(docs, labels).collect()}
    for doc, text in rows:
        w, text = words(text, lower=False), text or ""
        lines = [x for x in text.split("\n") if words(x)]
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert found[doc] == (len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered), failed)


def test_few_labels_certify_a_cutoff(spark):
    good = [(i, " ".join(f"word{i}x{j}" for j in range(12)), "de") for i in range(400)]
    docs = spark.createDataFrame([*good, (900, "a# b# c# d# e# f# g# h# i# j# k# l#", "de")], f"{DOCS}, lang string")
    labels = spark.createDataFrame([(i, 1) for i, *_ in good], "doc_id long, quality int")
    dropped = {n: [r.doc_id for r in quality_rules.judge_quality(docs, labels.where(f"doc_id < {n}")).where("NOT kept").collect()]
               for n in (100, 400)}
    assert dropped == {100: [], 400: [900]}


def test_edited_passages_are_found(spark):
    item = " ".join(f"item{i}" for i in range(40))
    edited = item.replace("item20", "other")
    rows = [(1, f"some words before {item} and after"), (2, f"x y {edited} z"), (3, "clean " * 50), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id long, text string")
    found = decontaminate.find_passages(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(1, 9, 3), (2, 9, 2)]


def test_index_finds_what_all_windows_hold():
    pick = random.Random(4)
    items = [" ".join(f"q{pick.randrange(3000)}" for _ in range(pick.randrange(12, 60))) for _ in range(200)]
    index, texts = decontaminate.Benchmark(list(range(200)), items, 5, 31), []
    for _ in range(600):
        own = pick.choice(items).split()
        for _ in range(pick.randrange(3)):
            at = pick.randrange(len(own))
            own[at : at + pick.randrange(2)] = ["zz"] * pick.randrange(2)
        texts.append(" ".join(["before"] * pick.randrange(9) + own + ["after"] * 9))
    hashes, starts = shingles(split_words(pa.array(texts)), 5)
    expected = set()
    for doc in range(len(texts)):
        own = hashes[starts[doc] : starts[doc + 1]]
        for item in np.unique(index.item[np.isin(index.hashes, own)]):  # others share nothing
            n = index.lengths[item]
            windows = (own[at : at + n] for at in range(max(1, len(own) - n + 1)))
            if any(index.similarity(item, window) >= 0.75 for window in windows):
                expected.add((doc, int(item)))
    found = {(doc, item) for doc, item, *_ in index.matches(hashes, starts, 0.75)}
    assert found <= expected and len(found) >= 0.97 * len(expected) > 200
    others = np.random.default_rng(1).integers(0, 1 << 16, (500, decontaminate.BLOCKS)).astype(np.uint16)
    assert index.candidates(others).shape[1] < 0.1 * len(others) * len(items)


def test_archives_round_trip(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u\n", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (5, "x", "é"), (6, "x", "é")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r[0]: tuple(r)[1:] for r in warc.archive_pages(frame, new_output_dir(spark, "archives")).collect()}
    first = {}
    for page, _, html in pages:
        data = (html or "").encode()
        response = first.setdefault(data, page)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = ("response", None) if response == page else ("revisit", response)
        assert found[page] == (len(data), digest, *kind)


def test_every_page_is_a_capture(spark):
    pages = [(None, "a", "x"), (None, "a", "x"), (None, "b", "yy"), (4, "c", "x"), (4, "c", "x"), (4, "d", "zzz"), (5, "e", "yy")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = warc.archive_pages(frame, new_output_dir(spark, "archives")).collect()
    expected = [(None, 1, "revisit", 4)] * 2 + [(None, 2, "revisit", 5), (5, 2, "response", None)]
    expected += [(4, 1, "response", None), (4, 1, "revisit", 4), (4, 3, "response", None)]
    found = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_page_layout():
    page = (
        "<head><title>T</title><body><ul><li>a<li>b<ol start=3><li>x</ol></ul><p>One <b>two<p>three<br>four&amp;"
        "<div hidden>no</div><table><tr><th>Name<th>N<tr><td>d<td>22</table><script>var t='</p>'</script>end"
    )
    assert html_text.page_text(page) == "- a\n- b\n  3. x\n\nOne two\n\nthree\nfour&\n\nName  N\nd     22\n\nend"
    for start in ("<div>all of it</div>", "all of it", "<p>all of it", "<b>all</b> of it", "<table><td>all of it</table>"):
        assert html_text.page_text(f"<html><head>\n<meta name=a>\n<title>T</title>\n{start}") == "all of it"
    drawing = "<svg><title>T</title><path/><defs/><text>one</text><text>two</text><defs><text>no</text></defs></svg>"
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math>"
    assert html_text.page_text(f"{drawing} and {formula}<svg/>.") == "one two and x=2."
    assert html_text.page_text(None) == "" and html_text.page_text("<div>" * 20000 + "x") == "x"


def test_cells_that_span_stand_in_their_columns():
    both = "<table><tr><th colspan=2>Both<th>C<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>"
    assert html_text.page_text(both) == "Both  C\na  b  c\n   d  e"
    long = "word " * 11 + "end"
    found = html_text.page_text(f"<table><tr><td>{long}<td>x<tr><td>a<td>b</table>").split("\n")
    assert found == [long, " " * 42 + "x", "a" + " " * 41 + "b"]
    wide = html_text.page_text("<table><tr><td colspan=1000>a<td rowspan=0>b<tr><td colspan=x>c</table>")
    assert wide == "a  b\nc"


def test_only_what_is_seen_is_text():
    page = "<div style='visibility:hidden'>no<b style='color: red; VISIBILITY: visible'>yes</b></div>"
    assert html_text.page_text(page) == "yes"
    assert html_text.page_text("<p style='--display:none-ish'>a<p style='/*;*/display : none !important'>b") == "a"
    assert html_text.page_text("<object data=x>instead</object>") == "instead"


def test_small_languages_share_their_cutoffs(spark):
    good = [(i, " ".join(f"word{i}x{j}" for j in range(12)), f"l{i % 4}") for i in range(600)]
    junk = [(900 + i, "a# b# c# d# e# f# g# h# i# j# k# l#", lang) for i, lang in enumerate(["l0", "l3", "unlabelled", None])]
    docs = spark.createDataFrame([*good, *junk], f"{DOCS}, lang string")
    labels = spark.createDataFrame([(i, 1) for i, *_ in good], "doc_id long, quality int")
    dropped = quality_rules.judge_quality(docs, labels).where("NOT kept").collect()
    assert sorted(r.doc_id for r in dropped) == [900, 901]


def test_cutoffs_keep_to_the_binomial_bound(spark):
    good = [(n < 10, n / 500) for n in range(500)]  # ten of 500 lie above every cutoff
    rows = [("=x", 100, 100, 0, 1, 0, 1, 0) if high else ("=x", 100, 0, 0, 1, 0, 1, 0) for high, _ in good]
    facts = "stratum string, word_chars long, n_symbols long, n_dup_lines long, n_lines long, n_repeat_words long, n_words long, n_shouts long"
    for risk in (0.02, 0.03, 0.05):
        tail = sum(math.comb(500, k) * risk**k * (1 - risk) ** (500 - k) for k in range(11))
        found = quality_rules.certified_cutoffs(spark.createDataFrame(rows, facts), risk, risk, 0.05).first()
        assert ("symbols" in found.cutoffs) == (tail <= 0.05 / 4)
        assert found.cutoffs["shouting"] == min(quality_rules.CUTOFFS)


def test_discriminant_equals_its_formula():
    pick = np.random.default_rng(3)
    size = len(quality_model.STATISTICS)
    classes = [pick.normal(k, 1 + k, (300, size)) for k in (0, 1)]
    moments = [(len(x), x.sum(axis=0), x.T @ x) for x in classes]
    model = quality_model.Discriminant.fit(*(np.array([m[i] for m in moments]) for i in range(3)), 0.1)
    own = [np.cov(x.T, bias=True) for x in classes]
    pooled = (own[0] + own[1]) / 2
    target = (pooled + np.diag(np.diag(pooled))) / 2 + 1e-4 * np.eye(size)
    weight = 1 - 0.9 * 300 / (300 + 10 * size)
    vectors, logs = np.concatenate(classes), []
    for x, covariance in zip(classes, own):
        covariance = (1 - weight) * covariance + weight * target
        apart = vectors - x.mean(axis=0)
        distance = (apart * np.linalg.solve(covariance, apart.T).T).sum(axis=1)
        logs.append(-distance / 2 - np.linalg.slogdet(covariance)[1] / 2)
    assert model.probability(vectors) == pytest.approx(1 / (1 + np.exp(logs[0] - logs[1])))


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_model.quality_scores(docs, labels).where("held_out").join(labels, "doc_id")
    right, n = scored.selectExpr("count_if(predicted = quality)", "count(*)").first()
    assert right >= 0.95 * n
