"""Periodic runs, source mixing and spelling variants against plain versions, on made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from marketspark.llm import source_mix, spelling_variants
from marketspark.llm.periodic_runs import find_runs
from marketspark.llm.source_mix import mix_sources, target_sizes
from marketspark.llm.spelling_variants import group_variants

DOCS = "doc_id long, text string, source string"


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + q >= max(24, 3 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods(spark):
    pick = random.Random(1)
    rows = [(None, None), (1, ""), (1, ""), (2, " \n"), (3, "a " * 30), (4, "b c " * 23), (5, "x y " * 12 + "x")]
    rows.append((6, " ".join(f"w{i % 4001}" for i in range(30_000))))
    for doc in range(10, 600):
        alphabet, words = pick.choice([2, 2, 3, 6, 40]), []
        part = []
        while len(words) < pick.randrange(1, 400):
            if pick.random() < 0.5 or not part:
                part = [str(pick.randrange(alphabet)) for _ in range(pick.randrange(1, 70))]
            words += part * pick.randrange(1, 6)
        rows.append((doc, " ".join(words)))
    expected = []
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words) if doc != 6 else [(0, 30_000, 4001)]
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        expected.append((doc, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int").repartition(3)
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert find_runs(docs.limit(0)).count() == 0


def test_targets_share_out_what_small_sources_cannot_give():
    assert target_sizes([100, 100, 100], [3, 1, 2], 1.5, 2).tolist() == [200, 250 / 3, 500 / 3]
    assert target_sizes([0, 10], [3, 1], 1.5, 2).tolist() == [0, 15]
    assert target_sizes([], [], 1.5, 2).tolist() == []
    with pytest.raises(ValueError):
        target_sizes([1], [1], 3, 2)


@pytest.fixture(scope="module")
def sources():
    pick = random.Random(2)
    rows = [(0, None, "b"), (0, None, "b"), (None, "one two three", None), (1, " \t", "empty"), (7, "same text", "a"), (7, "same text", "a")]
    for doc in range(10, 400):
        source = pick.choice(["a", "a", "a", "b", "é", None])
        rows.append((doc, " ".join(f"{doc}.{i}" for i in range(pick.randrange(0, 300))), source))
    rows.append((500, "\n".join(f"500.{i}" for i in range(20_000)), "a"))
    return rows


def test_sources_meet_their_targets(spark, sources, monkeypatch):
    monkeypatch.setattr(source_mix, "BIN_ROWS", 50)
    docs = spark.createDataFrame([(*r, 1, 2) for r in sources], DOCS + ", block int, start int")
    mixture = mix_sources(docs, shard_slots=300)
    rows = [tuple(r) for r in mixture.taken().collect()]
    assert sorted((str(r[0]), r[1]) for r in rows) == sorted((str(d), len((t or "").split())) for d, t, _ in sources)
    assert all(taken <= 2 * size for _, size, _, _, taken in rows)
    taken = Counter()
    for _, _, source_size, target, words in rows:
        taken[source_size, target] += words
    assert len(taken) == 5
    assert all(abs(words - target) <= 64 for (_, target), words in taken.items())
    again = mix_sources(docs.repartition(5), shard_slots=300).taken()
    assert sorted(map(str, map(tuple, again.collect()))) == sorted(map(str, rows))


def test_blocks_hold_the_words_taken(spark, sources):
    mixture = mix_sources(spark.createDataFrame(sources, DOCS), shard_slots=300)
    blocks = mixture.blocks().collect()
    places = defaultdict(list)
    for block in blocks:
        places[block.shard].append(block.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert {len(slots) for shard, slots in places.items() if shard < max(places)} == {300}
    taken = Counter()
    for row in mixture.taken().collect():
        taken[row.doc_id] += row.taken
    written = Counter(int(w.split(".")[0]) for b in blocks for w in b.text.split(" ") if "." in w)
    assert written == {d: n for d, n in taken.items() if d is not None and d >= 10 and n}
    assert max(Counter(w for b in blocks for w in b.text.split(" ") if "." in w).values()) <= 2


def test_an_empty_table_gives_an_empty_mix(spark):
    mixture = mix_sources(spark.createDataFrame([], DOCS))
    assert mixture.taken().count() == mixture.blocks().count() == 0


def near_words(word, alphabet):
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    added = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in alphabet}
    other = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in alphabet}
    return (cut | added | other) - {word}


def test_variants_equal_trying_all_changes(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "BUCKET_WORDS", 40)
    pick = random.Random(4)
    texts = [None, "", "12 34", "É" * 7 + " " + "é" * 7, "ab" * 20_000]
    counts = Counter()
    for _ in range(900):
        word = "".join(pick.choice("abé") for _ in range(pick.randrange(5, 9)))
        n = int(2 ** pick.uniform(0, 12))
        counts[word] += n
        texts.append((word.upper().replace("É", "é") + pick.choice("- 1\n×ª")[:1].replace("×", " ")) * n)
    docs = spark.createDataFrame([(t, "x") for t in texts * 1], "text string, word string").repartition(4)
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: near_words(w, "abé") & words.keys() for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 5 * words[word] else None
    expected = []
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        expected.append((word, forms[word], root, n, len(near[word]), words.get(forms[word])))
    found = [tuple(r) for r in group_variants(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert group_variants(docs.limit(0)).count() == 0
