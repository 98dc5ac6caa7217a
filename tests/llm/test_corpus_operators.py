"""Corpus operators against plain Python over small made-up texts."""

import random
import re
import time
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pedalcast.llm import (
    components,
    html_text,
    language,
    ngram_join,
    packing,
    phrase_index,
    quality_model,
    quality_rules,
    secret_scan,
    token_codes,
    token_counts,
)
from pedalcast.llm.tokens import encode_texts, read_tokenizer

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, short, blank, odd white space and a very long one."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(12)]
    near = []
    for text in base * 4:
        words = text.split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
        near.append(" ".join(words) + rng.choice(["", ".", " "]))
    odd = [None, "", "   ", "one", "Two words", "a  b\n c \n\n d", "x\x85y  \tz", "<|endoftext|> end", "one", "日本 語 🙂"]
    return base + near + odd + [" ".join(rng.choices(vocabulary, k=60_000)), "same line\n" * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 3 else i // 2 if i in (8, 9) else i, text, "a", "b") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, node string, token string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def byte_level():
    return read_tokenizer("byte_bpe_50k.json")


def rows(df, *columns):
    return sorted(map(str, df.select(*columns).collect()))


def expected(values, *columns):
    return sorted(f"Row({', '.join(f'{c}={v!r}' for c, v in zip(columns, row))})" for row in values)


def test_similarity_join_matches_all_pairs(docs, empty):
    data = [(row.doc_id, row.text) for row in docs.collect()]
    sets = []
    for _, text in data:
        words = SPACED.findall(lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, data):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    want = [(doc_id, len(s), least.get(g, doc_id)) for (doc_id, _), s, g in zip(data, sets, group)]
    names = ("doc_id", "n_shingles", "component_id")
    assert rows(ngram_join.ngram_components(docs), *names) == expected(want, *names)
    assert ngram_join.ngram_components(empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "u bigint, v bigint")
    found = dict(components.connected_components(edges).collect())
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_phrases_are_found_exactly_and_nearby(spark, docs, texts, empty):
    long, short = " ".join(SPACED.findall(texts[0])[20:45]), "Two words"
    items = spark.createDataFrame([(1, long), (2, short), (3, None), (None, long)], "item_id int, text string")
    windows = {}
    for item, text in ((1, long), (2, short)):
        words = ALPHANUMERIC.findall(lower(text))
        for i in range(max(1, len(words) - 9)):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    want = []
    for row in docs.collect():
        words, hit, found = ALPHANUMERIC.findall(lower(row.text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    found |= own
                    hit.update(range(i, i + n))
        want.append((row.doc_id, len(words), len(hit), sorted(found)))
    names = ("doc_id", "n_words", "n_hit", "items")
    assert rows(phrase_index.contamination(docs, items), *names) == expected(want, *names)
    assert phrase_index.contamination(empty, items).count() == 0
    assert {r.n_hit for r in phrase_index.contamination(docs, items.limit(0)).collect()} == {0}
    changed = spark.createDataFrame([(1, "a b c d e new f g h i j")], "doc_id int, text string")
    phrase = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id int, text string")
    assert phrase_index.contamination(changed, phrase).first().n_hit == 0
    assert phrase_index.contamination(changed, phrase, slop=1).first().n_hit >= 10


def test_rule_statistics(docs, empty):
    want = []
    for row in docs.collect():
        text = row.text or ""
        words = SPACED.findall(text)
        grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want.append((row.doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed))
    names = ("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed")
    found = quality_rules.assess(docs)
    assert rows(found, *names) == expected(want, *names)
    assert found.where("kept and base_failed").count() == 0
    assert quality_rules.keep_good(docs).count() == found.where("kept").count()
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.assess(empty).count() == 0


def test_ids_equal_the_library(texts, byte_level):
    tokenizer = Tokenizer.from_str(byte_level)
    want = [np.array(tokenizer.encode(x or "", add_special_tokens=False).ids, "<u4").tobytes() for x in texts]
    assert encode_texts(byte_level, pa.array(texts)) == want


def test_packing_keeps_every_token(docs, empty, byte_level):
    packed = packing.pack(packing.token_pieces(docs, byte_level, keep_ids=True)).toPandas()
    want = [x + bytes(4) for x in encode_texts(byte_level, pa.array([row.text for row in docs.collect()]))]
    assert packed.length.sum() == sum(map(len, want)) // 4
    assert (packed.ids.map(zlib.crc32) == packed.ids_crc32).all()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= 2048
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 2048) + 1
    assert packing.pack(packing.token_pieces(empty, byte_level)).count() == 0


def test_packed_sequences_hold_their_ids(spark, docs, byte_level):
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    joined = packing.sequences(packed).toPandas()
    want = encode_texts(byte_level, pa.array([row.text for row in docs.collect()]))
    assert joined.ids.map(len).sum() == sum(len(x) + 4 for x in want)
    assert (packed.toPandas().ids.map(zlib.crc32) == packed.toPandas().ids_crc32).all()


def test_packing_stays_tight_with_many_long_pieces(spark):
    pieces = spark.range(24_000).selectExpr("id doc_id", "0 piece", "if(id % 2 = 0, 1500L, 548L) length")
    packed = packing.pack(pieces)
    sizes = packed.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert sizes.sum() == 12_000 * 2048 and sizes.max() <= 2048
    assert len(sizes) < 1.03 * 12_000


def test_best_fit_closes_the_fullest():
    assert list(packing.best_fit([6, 5, 4, 5, 1], 10, 2)) == [(0, 0), (1, 0), (0, 6), (1, 5), (2, 0)]
    bins = [b for b, _ in packing.best_fit([9, 8, 7, 1, 2, 3], 10, 1)]
    assert bins == [0, 1, 2, 2, 2, 3]


def test_codes_round_trip(spark, docs, byte_level, tmp_path):
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 70_000, 2**31], 3000).astype(np.uint32)
    levels = token_codes.encode_levels(ids)
    for low, high in ((0, 3000), (511, 513), (1024, 1024), (7, 2999), (2999, 3000)):
        assert (token_codes.read_ids(levels, low, high) == ids[low:high]).all()
    token_codes.write_codes(docs, byte_level, str(tmp_path / "codes"))
    found = token_codes.read_documents(spark, str(tmp_path / "codes")).toPandas().sort_values("start")
    assert list(found.start) == [0, *found.n_tokens.cumsum()[:-1]]
    assert found.doc_id.dropna().is_monotonic_increasing
    want = [zlib.crc32(x + bytes(4)) for x in encode_texts(byte_level, pa.array([row.text for row in docs.collect()]))]
    assert sorted(found.ids_crc32) == sorted(want)


def test_prefix_counts(docs, texts):
    source = read_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(source)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    found = token_counts.count_tokens(docs, source)
    want = [(row.doc_id, len((row.text or "").encode()), count(row.text or "")) for row in docs.collect()]
    assert rows(found, "doc_id", "n_bytes", "n_tokens") == expected(want, "doc_id", "n_bytes", "n_tokens")
    some = [x for x in texts if x and len(x) < 60]
    ends, counts, bounds = token_counts.prefix_counts(source, pa.array(some))
    for text, low, high in zip(some, bounds, bounds[1:]):
        for length in range(len(text) + 1):
            assert token_counts.tokens_at(source, text, ends[low:high], counts[low:high], length) == count(text[:length])


def test_prefix_counts_inside_text_without_spaces(spark):
    source = read_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(source)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    some = ["one\ntwo,three;x=12", "日本語。中国語、don't", "ab,<|endoftext|>c", "e\u0301a.É"]
    ends, counts, bounds = token_counts.prefix_counts(source, pa.array(some))
    for text, low, high in zip(some, bounds, bounds[1:]):
        assert high - low > 2
        for length in range(len(text) + 1):
            assert token_counts.tokens_at(source, text, ends[low:high], counts[low:high], length) == count(text[:length])
    odd = ["İ,b", "cafe\u0301", "cafe\u0301,au", "a\x1f", "\x1f", unicodedata.normalize("NFD", "한국어.각,é1ñ。が;ガ"), "x\u0301\u0323.,\u0301a", "1\u0301İİ.İ", "ﬁ,Å,\u212b.K"]
    draw = random.Random(3)
    odd += ["".join(draw.choices("aİe\u0301\u0323,.1 \u1112\u1161\u11ab\x1f\u3099か。'sǅ\u0345ΐ\u200d\u00a0", k=12)) for _ in range(400)]
    ends, counts, bounds = token_counts.prefix_counts(source, pa.array(odd))
    for text, low, high in zip(odd, bounds, bounds[1:]):
        for length in range(len(text) + 1):
            assert token_counts.tokens_at(source, text, ends[low:high], counts[low:high], length) == count(text[:length]), (text, length)
    text = "日本語。\n" * 2000
    row = token_counts.count_tokens(spark.createDataFrame([(1, text)], "doc_id int, text string"), source).first()
    kept = text.encode()[: row.fit_bytes].decode()
    assert 2040 < count(kept) <= 2048 < row.n_tokens


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials and look-alikes.
    key, digest = "AKIA" + "Q7Z2" * 4, "9f3b" * 10
    data = [(1, f'say token = "{digest}" and {key} here', "x"), (2, "card 4467920212765298 only", "y"), (3, None, "z"), (3, "", "z")]
    docs = spark.createDataFrame(data, "doc_id int, text string, value string")
    model = secret_scan.train(secret_scan.example_findings(spark))
    found = {row.doc_id: row.secrets for row in secret_scan.secrets_by_document(docs, model).collect()}
    assert found == {1: [digest, key], 2: [], 3: []}
    clean = secret_scan.redact(docs, model)
    assert clean.columns == docs.columns and clean.count() == 4
    assert clean.where("doc_id = 1").first().text == 'say token = "[secret]" and [secret] here'


def test_secrets_without_digits_short_or_announced_later(spark):
    # Made-up credentials and look-alikes.
    key, digest = "AKIA" + "QZXW" * 4, "9f3b" * 10
    texts = {
        f"some words of {key} here": [key],
        "password = hunter2!x and more": ["hunter2!x"],
        "PASSWORD=kzwqmbt": ["kzwqmbt"],
        f"merged in commit {digest} but token = {digest}": [digest],
        f"merged in commit {digest}": [],
        "password = required\nAuthor: Josephine\nthe token: economy": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    model = secret_scan.train(secret_scan.example_findings(spark))
    found = {row.doc_id: row.secrets for row in secret_scan.secrets_by_document(docs, model).collect()}
    assert found == dict(enumerate(texts.values()))


def test_secrets_are_masked_where_they_were_found(spark):
    # Made-up credentials and look-alikes.
    image = "iVBORw0KGgo9" * 12
    texts = {
        "password = winter\nmidwinter, a winter tale": ("password = [secret]\nmidwinter, a winter tale", ["winter"]),
        "postgres://admin:s3cretPw9@host/db": ("postgres://admin:[secret]@host/db", ["s3cretPw9"]),
        f'<img src="data:image/png;base64,{image}">': (None, []),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    model = secret_scan.train(secret_scan.example_findings(spark))
    found = {row.doc_id: row.secrets for row in secret_scan.secrets_by_document(docs, model).collect()}
    assert found == {i: secrets for i, (_, secrets) in enumerate(texts.values())}
    clean = {row.doc_id: row.text for row in secret_scan.redact(docs, model).collect()}
    assert clean == {i: masked or text for i, (text, (masked, _)) in enumerate(texts.items())}


def test_long_text_without_spaces_is_scanned_quickly(spark):
    docs = spark.createDataFrame([(1, "日本語の文章" * 170_000), (2, "unbroken" * 130_000)], "doc_id int, text string")
    begun = time.monotonic()
    assert secret_scan.find_candidates(docs).count() == 0
    assert time.monotonic() - begun < 20


def test_page_text_on_unseen_pages():
    field = html_text.train(html_text.example_pages())
    right = total = 0
    for page, labels in html_text.example_pages(100, seed=77):
        own = html_text.blocks(page)
        kept = html_text.main_texts(field, [page])[0].split("\n\n")
        right += sum((block.text in kept) == label for block, label in zip(own, labels))
        total += len(labels)
    assert right / total > 0.95
    page = "<nav><a href=#>Home</a></nav><article><h1>A &amp; b</h1><p>Some <i>long</i>\n text.<p>More text.</article><footer>&copy; me</footer>"
    assert html_text.main_texts(field, [page, None, ""]) == ["A & b\n\nSome long text.\n\nMore text.", "", ""]


def test_clutter_that_looks_like_an_article():
    field = html_text.train(html_text.example_pages())
    text = "<h1>A title</h1><p title=it's>Some long text of the page.</p><p>More text, and it's long as well.</p>"
    want = "A title\n\nSome long text of the page.\n\nMore text, and it's long as well."
    comment = "<article class=comment-body><p>I read this text and liked it a lot.</p></article>"
    pages = [
        f'<article>{text}</article><div id="comments" class="comments-area">{comment * 3}</div>',
        f'<article class="post">{text}<footer class="entry-footer">Posted in some place by someone</footer></article>',
        f'<table><tr><td><a href="/">Home</a></td><td><a href="/b">Books</a></td></tr></table><article>{text}</article>',
    ]
    assert html_text.main_texts(field, pages) == [want] * 3


@pytest.mark.parametrize("part", ["<button>", "<div>a", "<b>", "<x y", "<a b='", "</i>a</p>", "<svg><p>a", "<!x", "<ul class=a><li>b"])
def test_long_broken_pages_take_no_longer(part):
    begun = time.monotonic()
    html_text.blocks("<b>" * 100_000 + part * (1_000_000 // len(part)))
    assert time.monotonic() - begun < 10


def test_pages_with_omitted_end_tags_and_many_names():
    field = html_text.train(html_text.example_pages())
    text = "<article><h1>A title</h1><p>Some long text of the page.</p><p>More text.</p></article>"
    head = "<html><head><title>No text</title><meta charset=utf-8><script>'<p>no'</script>"
    want = "A title\n\nSome long text of the page.\n\nMore text."
    pages = [f"{head}<body>{text}", f"{head}{text}", f"<svg/>{text}", f"<svg viewBox='0 0 1 1'/>{text}<svg><text>no</text></svg>", f"<button>{text}"]
    assert html_text.main_texts(field, pages) == [want] * len(pages)
    names = " ".join(f"{a}{b}" for a in "qwxz" for b in "abcdefghijklmnop")
    own = html_text.blocks(f'<footer class="comments"><div class="{names}"><p>Some text.</p></div></footer>')[0]
    assert {html_text._feature("in footer"), html_text._feature("named comments")} <= set(own.features)


def test_language_and_quality_on_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    from pedalcast.llm import jobs

    languages = jobs.document_languages(spark, folder).where("held_out")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right, total = languages.join(docs, "doc_id").selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right / total > 0.95
    scores = jobs.quality_scores(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right, total = scores.join(labels, "doc_id").selectExpr("count_if(quality = predicted)", "count(*)").first()
    assert right / total > 0.9


def test_rare_languages_are_learned(spark):
    # Made-up texts: one is copied thousands of times, all share a long opening.
    opening = "Terms of use apply here. " * 40
    rows = [(opening + "the house and the garden", "en")] * 4000
    rows += [(opening + f"the {i} houses are near the river and the old garden " * 30, "en") for i in range(2000)]
    rows += [(opening + "talon puutarha on joen rannalla ja se on vanha " * 30, "fi")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    chosen = language.sample(labelled).toPandas()
    assert chosen.lang.value_counts().to_dict() == {"en": 400, "fi": 1}
    assert "puutarha" in chosen.text[chosen.lang == "fi"].item()
    assert chosen.text.str.contains("river").mean() > 0.7


def test_long_words_are_read_whole(spark):
    # Made-up sentences without spaces: only their middles tell the languages apart.
    rng = random.Random(2)
    middle = lambda letters: "一二三四五六七八九十" + "".join(rng.choices(letters, k=40)) + "千万年"
    rows = [(i, "。".join(middle(x) for _ in range(4)), lang) for i in range(60) for lang, x in (("ja", "のはをがにで"), ("zh", "的是在了不和"))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.train(docs.where("doc_id < 40"))
    found = language.identify(docs.where("doc_id >= 40 and lang = 'ja'"), model)
    assert {row.lang_pred for row in found.collect()} == {"ja"}
    mixed = spark.createDataFrame([(1, middle("的是在了不和") + " のは のは")], "doc_id int, text string")
    assert language.identify(mixed, model).first().lang_pred == "zh"


def test_models_without_labels(spark, docs, empty):
    none = language.train(docs.withColumn("lang", docs.node).limit(0))
    assert {row.lang_pred for row in language.identify(docs, none).collect()} == {"und"}
    statistics = quality_model.document_statistics(docs)
    assert {row.score for row in quality_model.score(statistics, None).collect()} == {0.5}
    assert quality_model.document_statistics(empty).count() == 0
