"""The corpus operators on small rows with nulls, empty and long texts, repeats and clashing column names."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tessera.llm import (decontamination, fingerprints, jobs, language, mixing, near_duplicates, quality, site_style,
                         text_arrays, token_counts, token_files, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, fingerprint string, part int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulmnrst", k=draw.randint(2, 9))) for _ in range(words))


def table(spark, rows):
    """Documents of (doc_id, text, source), with more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", s, 1, 0.5, "f", 3) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up documents: copies, near copies, a repeated row, nulls and a long text."""
    base = prose(1, 300).split()
    near = [*base[:150], "changed", *base[151:]]
    return [(1, " ".join(base), "a"), (2, " ".join(near), "b"), (3, " ".join(base).upper(), None), (4, prose(2, 200), "a"),
            (4, prose(2, 200), "a"), (5, None, "a"), (6, "", "b"), (7, "!!! ???", "c"), (None, prose(3, 40), "c"),
            (8, prose(4, 30_000), "c"), (9, "two words", None)]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return table(spark, odd_rows)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def test_near_duplicates_group_copies_and_near_copies(odd, empty):
    rows = near_duplicates.near_duplicates(odd).collect()
    assert len(rows) == 11
    groups = {r.doc_id: r.class_id for r in rows if r.doc_id}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9}
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.schema == odd.schema
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 7, 8, 9]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_agree_with_brute_force(spark):
    draw, rows = random.Random(5), []
    for family in range(12):
        words = prose(100 + family, 120).split()
        for copy in range(5):
            other = list(words)
            for place in draw.sample(range(120), copy * 2):
                other[place] = f"w{family}x{copy}x{place}"
            rows.append((family * 10 + copy, " ".join(other), "a"))
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t, _ in rows for w in [t.split()]}
    linked = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8}
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(table(spark, rows)).collect()}
    assert linked and all(found[a] == found[b] for a, b in linked)
    assert all(found[i] // 10 == i // 10 for i in found)
    pairs = {(r.doc_id, r.like_id) for r in fingerprints.similar_documents(table(spark, rows)).collect()}
    exact = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8}
    assert pairs and pairs <= exact


def test_near_copies_are_found_among_texts_that_share_a_passage(spark):
    passage, rows = prose(700, 80), []
    for i in range(300):
        own = prose(1000 + i, 20).split()
        rows.append((i, f"{passage} {' '.join(own)}", "a"))
        if i < 60:
            own[6] = own[14] = "changed"
            rows.append((1000 + i, f"{passage} {' '.join(own)}", "a"))
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(table(spark, rows)).collect()}
    assert found == {i: i % 1000 for i, _, _ in rows}


def test_common_shingles_are_counted_from_short_summaries(spark, monkeypatch):
    passage, texts = prose(800, 12), []
    for i in range(1200):  # four copies of each text; every 60th text also has the passage
        texts.append(prose(3000 + i // 4, 30) + (f" {passage}" if i % 60 == 0 else ""))
    stored = {}
    monkeypatch.setattr(near_duplicates, "saved", lambda df, name: stored.setdefault(name, df.cache()))
    docs = table(spark, [(i, t, "a") for i, t in enumerate(texts)]).coalesce(1)
    shingles, found, documents = near_duplicates.common_shingles(docs)
    counts = Counter(near_duplicates.ShingleSets().read(texts)[1].tolist())
    assert documents == 1200
    assert dict(zip(shingles, found, strict=True)) == {s: n for s, n in counts.items() if n >= 12}
    assert len(shingles) == 8 and stored["shingle-summary"].count() < 50 < len(counts)


def test_small_batches_hold_all_rows_in_order():
    texts = ["a" * 60, None, "", "b" * 250, "\u00e9" * 40, "c", None]
    batch = pa.RecordBatch.from_pydict({"id": list(range(7)), "text": pa.array(texts, pa.string())})
    parts = list(text_arrays.small_batches(iter([batch, batch.slice(0, 0), batch.slice(5)]), 100))
    assert [i for p in parts for i in p.column("id").to_pylist()] == [*range(7), 5, 6]
    assert [p.num_rows for p in parts] == [3, 4, 2]


def test_fingerprints_follow_the_text_only(odd, empty):
    fixed = fingerprints.with_fingerprint(odd.where("doc_id = 2")).first().fingerprint
    compare = {"self": ("fingerprint", "fingerprint"), "like_2": ("fingerprint", "fixed")}
    rows = fingerprints.with_fingerprint(odd.withColumn("fixed", F.lit(fixed)), likeness=compare).collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert len(rows) == 11 and all(r.self == 1 for r in rows)
    assert prints[1] == prints[3] != prints[2] and prints[5] == prints[6] == prints[7] == "f" * 512
    same = sum(prints[1][k : k + 4] == prints[2][k : k + 4] for k in range(0, 512, 4)) / 128
    assert same > 0.9 and {r.like_2 for r in rows if r.doc_id == 1} == {same}
    assert fingerprints.with_fingerprint(empty).count() == 0


def test_mix_meets_targets_and_limits(spark, odd, empty):
    rows = mixing.mix(odd).collect()
    assert len(rows) == 11 and all(0 <= r.taken <= 2 * r.size for r in rows)
    assert mixing.mix(empty).count() == 0
    draw = random.Random(1)
    many = table(spark, [(i, "w " * draw.randint(1, 60), f"s{i % 4}" if i % 3 else "s0") for i in range(3000)])
    mix = mixing.mix(many).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in mix:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 60 and target[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    assert sorted(mix) == sorted(mixing.mix(many.repartition(7)).collect())
    out = mixing.mixed_documents(many)
    assert out.schema == many.schema and out.count() == sum(r.copies for r in mix)


def test_token_files_round_trip(spark, odd, odd_rows, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    extra = table(spark, [(20, "It's <|endoftext|> «naïve»,\tΣΑΣ... don't!!", "a"), (21, "word " * 70_000, "a")])
    token_files.write_token_files(odd.union(extra), str(tmp_path / "ids"), path)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = sorted([(i or 0, t or "") for i, t, _ in odd_rows] + [(r.doc_id, r.text) for r in extra.collect()])
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert ((row.doc_id or 0), row.start, row.n_tokens) == (doc_id, start, len(ids) // 4)
        assert zlib.crc32(row.token_ids) == zlib.crc32(ids)
        start += row.n_tokens
    token_files.write_token_files(empty, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_token_files_send_few_long_texts_at_once(spark, tmp_path, monkeypatch):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, sizes = spark.conf.get(key), tmp_path / "sizes"
    sizes.mkdir()

    def seen(batches):
        for batch in batches:
            (sizes / f"{batch.num_rows}").touch()
            yield batch

    monkeypatch.setattr(token_files, "small_batches", seen)
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text")).coalesce(1)
    token_files.write_token_files(docs, str(tmp_path / "ids"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = [int(p.name) for p in sizes.iterdir()]
    assert found and max(found) <= token_files.BATCH and spark.conf.get(key) == before


def test_encoder_forgets_words_without_harm():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = token_files.WordEncoder(open(path).read(), 2, most_bytes=10_000), Tokenizer.from_file(path)
    for seed in (1, 2, 1, 3):
        text = prose(seed, 60) + " " + prose(1, 60)
        assert encoder.encode([text]) == [np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()]


def test_encoder_tells_words_from_wrongly_decoded_ones():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = token_files.WordEncoder(open(path).read(), 2), Tokenizer.from_file(path)
    # Made up for the test: the second word is the first one's UTF-8 bytes read as Latin-1.
    for text in ("\u00e9lan", "\u00c3\u00a9lan", "\u00c3\u00a9lan \u00e9lan", "Word### WORD (word)*** don't' x<|endoftext|>", "a_ a_b_ 7%% ###"):
        assert encoder.encode([text]) == [np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()]


def test_encoder_keeps_one_entry_for_a_word_and_its_marks():
    encoder = token_files.WordEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read(), 2)
    calls, encode = [], encoder.tokenize
    encoder.tokenize = lambda word: calls.append(word) or encode(word)
    encoder.encode(["word Word word, WORD### word*** (word)"])
    assert calls == ["word"]


def test_encoder_refuses_tokens_with_white_space():
    with pytest.raises(ValueError, match="white space"):
        token_files.WordEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read(), 2)


@pytest.mark.parametrize("ids", [[], [7], [5] * 300, list(range(1000)), [0, 2**32 - 1] * 70, [1] * 127 + [2**31]])
def test_packed_blocks_give_ids_back(ids):
    ids = np.array(ids, np.uint32)
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_token_counts_equal_the_tokenizer(odd, odd_rows):
    vocabulary = token_counts.unigram_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    reference = Tokenizer(models.Unigram(vocabulary, 0, True))
    reference.pre_tokenizer = pre_tokenizers.Metaspace()
    counts = sorted(r.n_tokens for r in token_counts.token_counts(odd, vocabulary).collect())
    assert counts == sorted(len(reference.encode(t or "").ids) for _, t, _ in odd_rows)
    texts = ["  two  gaps ", " lead", "a\nb\tc", "snow ☃ \U0001f9ff", "▁own▁mark", "<s> <0x41>", "日本語 text"]
    assert token_counts.PieceCounter(vocabulary).count(texts) == [len(reference.encode(t).ids) for t in texts]


def edit_distance_within(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_distance_equals_the_plain_recurrence():
    draw = random.Random(3)
    for _ in range(300):
        pattern, text = ("".join(draw.choices("abc", k=draw.randint(1, n))) for n in (90, 120))
        assert decontamination.distance(pattern, text) == edit_distance_within(pattern, text)


def test_benchmark_items_are_found_within_the_budget(spark, odd, empty):
    item = prose(50, 40)
    words = item.split()
    near = " ".join([*words[:20], words[20] + "x", *words[21:]])
    far = " ".join(w if k % 3 else "other" for k, w in enumerate(words))
    docs = table(spark, [(1, f"{prose(51, 90)}\n{item.upper()}! {prose(52, 9)}", "a"), (2, f"{near} {prose(53, 50)}", "a"),
                         (3, far, "a"), (4, None, "a"), (5, "short item", "a"), (6, f"a short item {prose(54, 20)}", "a")])
    tests = spark.createDataFrame([(1, item), (2, "Short item."), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.contaminated(docs, tests).collect()}
    assert found == {(1, 1, 0), (2, 1, 1), (5, 2, 0)}
    clean = decontamination.without_benchmark_items(docs, tests)
    assert clean.schema == docs.schema and sorted(r.doc_id for r in clean.collect()) == [3, 4, 6]
    assert decontamination.contaminated(empty, tests).count() == 0
    assert decontamination.without_benchmark_items(odd, tests.limit(0)).count() == 11


def test_items_of_few_words_are_found_inside_documents():
    items = ["水在标准大气压下的沸点是多少", "น้ำเดือดที่อุณหภูมิเท่าใด", "Donaudampfschifffahrtsgesellschaft gegründet wann?"]
    matcher = decontamination.ItemMatcher(list(enumerate(items)))
    for i, item in enumerate(items):
        assert list(matcher.matches(f"{prose(60, 30)} {item} {prose(61, 30)}")) == [(i, 0)]
    assert list(matcher.matches(f"请回答{items[0]}谢谢")) == [(0, 0)]


def test_quality_prefers_what_labels_prefer(spark, odd, empty):
    rows = [(i, prose(i, 80), "a") if i % 2 else (i, " ".join(w + "###" for w in prose(i, 80).split()), "a") for i in range(120)]
    docs = table(spark, rows)
    model = quality.quality_model(docs, spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (3, None)], "doc_id long, quality int"))
    scores = {r.doc_id: r.score for r in quality.with_quality(docs, model).collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(80, 120))
    kept = quality.good_documents(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {i for i in scores if scores[i] >= 0.7}
    assert all(0 <= r.score <= 1 for r in quality.with_quality(odd, model).collect())
    unlabelled = quality.quality_model(empty, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.good_documents(odd, unlabelled).count() == 11


def test_toxicity_catches_misspellings_and_spares_quotations(spark, odd, empty):
    model = toxicity.toxicity_model(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    texts = {1: f"{prose(1, 20)} you are an idiot", 2: f"{prose(2, 20)} you idiiot!", 3: f'{prose(3, 20)} she said "idiot" then',
             4: prose(4, 20), 5: None}
    docs = table(spark, [(i, t, "a") for i, t in texts.items()])
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, model).collect()}
    assert scores[1] >= scores[2] > scores[3] > scores[4] == scores[5]
    assert toxicity.with_toxicity(odd, model).count() == 11


@pytest.mark.parametrize("text, weights, strength", [
    ("you,idiot.You", [1.0], 1.0), ("st*pid", [0.8], 0.8), ('"one two" idiot "three four"', [1.0], 1.0), ('he wrote "an idiot" there', [1.0], 0.2)])
def test_marks_and_quotations(text, weights, strength):
    lexicon = toxicity.Lexicon(list(toxicity.INSULTS), set())
    assert [w for t in text.split() if (w := lexicon.weight(t))] == weights
    assert np.isclose(np.expm1(lexicon.read(text)[2]), strength)


def test_toxicity_of_documents_held_out(spark, data_dir):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").dropna().collect()}
    judged = [(labels[r.doc_id], r.predicted) for r in jobs.toxicity_scores(spark, f"{data_dir}/sf0.1").collect()
              if r.held_out and r.doc_id in labels]
    assert judged.count((1, 1)) >= 0.93 * sum(label for label, _ in judged)
    assert judged.count((0, 1)) <= 5


def test_lexicon_accepts_exactly_one_edit():
    lexicon, terms = toxicity.Lexicon(["moron", "scum"], set()), ["moron", "scum"]
    def edits(a, b):
        return a == b or any(a[:i] + a[i + 1:] == b or a == b[:i] + b[i + 1:] or len(a) == len(b) and a[:i] + a[i + 1:] == b[:i] + b[i + 1:]
                             for i in range(max(len(a), len(b))))
    for word in ["moron", "morn", "mooron", "maron", "moroon", "moronx", "xmoron", "mro", "marin", "scum", "scam", "scu", "oron"]:
        want = 1.0 if word in terms else toxicity.NEAR if edits(word, "moron") else 0.0
        assert lexicon.weight(word) == want, word


def test_lexicon_accepts_swaps_and_two_edits_of_long_terms():
    lexicon = toxicity.Lexicon(["idiot", "moron", "worthless"], set())
    for word in ["idoit", "mroon", "wortless", "wrothles", "worthlesss", "vorthles", "owrthelss"]:
        assert lexicon.weight(word) == toxicity.NEAR, word
    for word in ["idto", "mrono", "worth", "wrthls", "pilot"]:
        assert lexicon.weight(word) == 0, word


def test_all_terms_of_a_labelled_sample_are_learned(spark):
    words = {f"term{i}" for i in range(700)}
    sample = spark.createDataFrame([(1, " ".join([*sorted(words), f"own{i}"])) for i in range(3)] + [(0, prose(i, 50)) for i in range(10)], "label int, text string")
    assert words <= set(toxicity.learned_words(sample)[0])


def test_languages_are_told_apart_and_mixed(spark, empty, odd):
    def made(letters, seed, n):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))
    rows = [(i, made("abcdef", i, 60), "s") for i in range(30)] + [(i, made("uvwxyz", i, 60), "s") for i in range(30, 60)]
    docs = table(spark, rows).withColumn("lang", F.when(F.col("doc_id") < 30, "aa").otherwise("zz"))
    model = language.language_model(docs)
    probe = table(spark, [(1, made("abcdef", 99, 50), "s"), (2, made("uvwxyz", 98, 300) + " " + made("abcdef", 97, 100), "s"), (3, "12 !?", "s"), (4, None, "s")])
    found = {r.doc_id: r for r in language.with_languages(probe, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["aa", "zz", "und", "und"]
    assert found[1].score == 1 and found[2].score == pytest.approx(0.75, abs=0.05) and found[3].score == 0
    assert {r.lang_pred for r in language.with_languages(odd, language.language_model(empty)).collect()} == {"und"}


def test_a_text_is_read_alike_beside_any_other():
    reader = language.TrigramReader()
    texts = ["one", "", "two words", "\u0301\u0302", "e\u0301", "12", "Ünï"]
    alone = [reader.read([t])[1].tolist() for t in texts]
    for order in (texts, texts[::-1]):
        owner, gram = reader.read(order)
        assert [gram[owner == i].tolist() for i in range(len(order))] == [alone[texts.index(t)] for t in order]
    assert [len(a) > 0 for a in alone] == [True, False, True, False, True, False, True]


@pytest.mark.parametrize("html, text", [
    ("<ul><li class='share'>Share me<li>First point<ul><li>inner</ul><li>last</ul>", "First point inner last"),
    ("<table><tr><td class='ad'>buy<td>cell<tr><th class='notice'>no<th>head</table>", "cell head"),
    ("<p class='notice'>no<div>Text</div>", "Text"), ("<dl><dt class='share'>no<dd>yes</dl>", "yes"),
    ("<p>Text <span class='ad'>buy</span> end</p>", "Text end"), ("<p>Text<a class='share'>no</a>", "Text"),
    ("<article><p>Text</p></article><div id='comment-12'>no</div><ol class='comment-list'><li>no</ol>", "Text"),
    ("<p>one<table><tr><td><p>two</table>three", "one two three")])
def test_markup_without_end_tags_and_inline_adverts(html, text):
    assert " ".join(t for _, t in site_style.page_blocks(html)) == text


def test_names_of_wrappers_do_not_empty_a_page():
    def text(html):
        return " ".join(t for _, t in site_style.page_blocks(html))
    for names in ("layout has-sidebar", "no-sidebar", "sidebar"):
        assert text(f"<div class='{names}'><nav>no</nav><main><p>Text</p></main><div class='share'>no</div></div>") == "Text"
    assert text("<article><div class='article-header'><h1>Headline</h1></div><p>Text</p></article>") == "Headline Text"
    assert text("<main>Text</main><div class='comments'><article>no</article></div>") == "Text"


def test_main_text_drops_what_the_site_repeats_inside_articles(spark):
    rows = [(i, f"https://a.example/{i}", f"<article>By us<p>{prose(i, 9)}</p><div class='box'>Read our terms</div></article>") for i in range(8)]
    rows += [(i, f"https://b.example/{i}", "<article><p>One text on all pages</p></article>") for i in range(10, 18)]
    found = {r.page_id: r.text for r in site_style.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: prose(i, 9) if i < 10 else "One text on all pages" for i, *_ in rows}


def test_main_text_drops_what_the_site_repeats(spark):
    def page(i):
        return (f"<html><head><title>t</title></head><body><nav>menu</nav><div class='x'>Same on all pages</div><div class='story'>Text &amp; {i}"
                f"<b>bold</b><p>second {prose(i, 5)}<p>third<aside>no</aside></div><section class='comments'>no</section><footer>no</footer></body>")
    rows = [(i, f"https://Host.example/{i}", page(i), "x") for i in range(8)]
    rows += [(90, None, None, "x"), (91, "bad url", "", "x"), (92, "https://one.example", "<article><h1>A\n b</h1>c<script>x</script></article><p clas", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in site_style.main_text(pages).collect()}
    assert all(found[i] == f"Text & {i}bold second {prose(i, 5)} third" for i in range(8))
    assert (found[90], found[91], found[92]) == ("", "", "A b c")
    assert site_style.main_text(pages.limit(0)).count() == 0
