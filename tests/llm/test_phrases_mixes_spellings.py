"""Phrase mining, source mixing and spelling groups against plain Python; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pedalcast.llm import collocations, mixing, ngram_join, spelling
from pedalcast.llm.words import mix

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["New", "york", "city", "hall", "été", "a", "of", "the", "x\x85y", "日本"]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(rng.randint(0, 60)))
        rows.append((i // 2 if i > 140 else i, text + " new york city" * (i % 3), rng.choice(["en", "fr", None]), rng.choice(["b", "a", "ä", None]), 7))
    rows += [(500, None, "en", "a", 7), (501, "", None, "empty", 7), (502, "of the " * 30_000, "en", "long", 7), (None, "the city", "und", "a", 7)] * 2
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n int").repartition(3)


def phrases_by_hand(rows, least, first):
    total, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i : i + k]] = max(around[p[i : i + k]], a)
        ranked = []
        for p, a in frequent.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:first], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("most_held", [1000, 0])
def test_collocations_equal_counts_by_hand(docs, most_held):
    want = phrases_by_hand([(row.lang, row.text) for row in docs.collect()], 8, 15)
    assert len(want) > 30
    assert sorted(map(tuple, collocations.collocations(docs, 8, 15, most_held=most_held).collect())) == want


def test_collocations_of_no_texts(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_quotient_filters_lose_nothing():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 62, 3000).astype(np.uint64)
    assert (collocations.unmix(mix(keys)) == keys).all()
    first, second = np.repeat(keys[:2000], rng.integers(1, 600, 2000)), keys[1000:]
    parts = defaultdict(list)
    for part in [*collocations.build_filter(first, 5), *collocations.build_filter(second, 5)]:
        parts[part["shard"]].append(part)
    merged = {}
    for own in parts.values():
        merged.update(zip(*(x.tolist() for x in collocations.merge_filters(own))))
    assert merged == Counter(first.tolist()) + Counter(second.tolist())


def sources_of(streams, share=1.5):
    sizes = streams.groupBy("key", "source").agg({"size": "sum"}).toDF("key", "source", "source_size")
    return mixing.fill_targets(sizes.selectExpr("*", "case when source = 'a' then 3 else 1 end weight"), share)


def test_mix_takes_what_sources_should_give(docs):
    streams = mixing.word_streams(docs, keep_text=True)
    sources = sources_of(streams)
    targets = {row.key: row for row in sources.collect()}
    total = sum(row.source_size for row in targets.values())
    assert sum(row.target for row in targets.values()) == pytest.approx(1.5 * total)
    level = max(row.target / row.weight for row in targets.values())
    for row in targets.values():
        assert row.target == pytest.approx(min(2 * row.source_size, level * row.weight))

    words = {row.row: SPACED.findall(row.text or "") for row in streams.collect()}
    parts = mixing.mix_sources(streams, sources, block=16, shard_blocks=500).collect()
    uses, by_source, shards = Counter(), Counter(), Counter()
    for part in parts:
        assert part.text.split(" ") == words[part.row][part.begin : part.begin + part.length]
        uses.update((part.row, i) for i in range(part.begin, part.begin + part.length))
        by_source[part.source] += part.length
        shards[part.shard] += part.length
    assert max(uses.values()) <= 2
    assert by_source == {row.source: round(row.target) for row in targets.values() if row.target}
    assert len(shards) > 5 and max(shards.values()) < 2 * min(shards.values())


def test_mix_does_not_depend_on_partitions(docs):
    def taken(df):
        streams = mixing.word_streams(df)
        parts = mixing.mix_sources(streams, sources_of(streams), block=16)
        return sorted(map(str, parts.drop("row").collect()))

    assert taken(docs) == taken(docs.repartition(7))


def test_mix_of_no_documents(docs):
    for none in (docs.limit(0), docs.where("text is null")):
        streams = mixing.word_streams(none)
        assert mixing.mix_sources(streams, sources_of(streams)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_and_its_inverse(size):
    order = mixing.permuted(np.arange(size), size, 9)
    assert sorted(order) == list(range(size))
    assert (mixing.permuted(order, size, 9, backwards=True) == np.arange(size)).all()


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_spelling_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))): rng.choice([2, 3, 30, 400]) for _ in range(400)}
    long = "".join(rng.choices("abcdefg", k=5000))
    words |= {long: 50, long[:70] + long[71:]: 4, long[:-1] + "z": 5, "z" + long: 5, "zz" + long: 5}
    found = spelling.spelling_groups(spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n bigint, form string"))
    near = {w: [x for x in words if x != w and one_edit(w, x)] for w in words}
    forms = {}
    for word, n in words.items():
        best = min(near[word], key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best and words[best] >= 10 * n else None
    want = []
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        want.append((word, n, len(near[word]), forms[word], words.get(forms[word]), root))
    assert sorted(map(str, want)) == sorted(str(tuple(row)) for row in found.select("word", "n", "n_near", "form", "form_n", "root").collect())


def test_words_are_runs_of_latin_letters(docs, spark):
    rows = spark.createDataFrame([(1, "ÀBCdef1ghIJ öäü-Öl"), (None, None), (2, "")], "doc_id int, text string")
    assert [row.run for row in spelling.letter_runs(rows, 3).collect()] == ["Àbcdef", "ghij", "öäü"]
    counted = spelling.count_words(spelling.letter_runs(docs, 1).withColumnRenamed("run", "word"), 4, 2)
    runs = Counter(w for row in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", lower(row.text)))
    assert dict(map(tuple, counted.collect())) == {w: n for w, n in runs.items() if len(w) >= 4 and n >= 2}
    assert spelling.spelling_groups(counted.limit(0)).count() == 0


def test_similar_texts_in_a_crowd_of_edited_copies(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(90)]
    texts = []
    for _ in range(260):
        own = list(base)
        for _ in range(rng.randint(1, 5)):
            own[rng.randrange(90)] = f"v{rng.randrange(3)}"
        texts.append(own)
    sets = [{tuple(own[i : i + 5]) for i in range(86)} for own in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: group.index(g) for g in group}
    rows = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(texts)], "doc_id int, text string")
    found = {row.doc_id: row.component_id for row in ngram_join.ngram_components(rows).collect()}
    assert found == {i: least[g] for i, g in enumerate(group)}
    assert 1 < len(set(group)) < 260
