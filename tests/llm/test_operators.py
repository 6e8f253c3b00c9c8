"""Every corpus operator against a plain version on small rows that are made up for the test."""

import hashlib
import itertools
import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from factorflow.llm import (
    jaccard_join,
    language_evidence,
    packing,
    paragraph_sketch,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    source_mixing,
    spans,
    token_prefixes,
)
from factorflow.llm.tokenizers_cache import byte_level_ids, load
from factorflow.sources.store import StageStore

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BYTES, WORDS = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "word_bpe_49k.json")

STORY = " ".join(f"word{k} goes to place{k % 7}" for k in range(40))
TEXTS = [
    None, "", "  \n\t", "one two", "One  two", STORY, STORY, STORY.upper(), STORY + " and more", STORY[: len(STORY) // 2],
    "line\nline\nother\nline", "a b c a b c a b c", "é ü 漢字   x", "x" * 3000, " ".join(["long"] * 6000),
    "mail jane (at) example (dot) com or joe@example.com", 'token = "0123456789abcdef0123456789abcdef"', "it's they'll <|endoftext|> don't",
]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, id string, row int, words int, run int, tile string, draw int"


def rows():
    made = [(k, t, ["a", "b", None][k % 3], "en", len(t) if t else None, "x", 1, 2, 3, "y", 4) for k, t in enumerate(TEXTS)]
    return [*made, made[5], made[5], (None, "text without an id", None, None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, quality int")


def operators(labels):
    no_pages = lambda d: d.select(F.col("doc_id").alias("page_id"), F.concat(F.lit("http://a.example.com/"), "id").alias("url"), F.col("text").alias("html"), "row", "words")
    return {
        "rules": lambda d: quality_rules.judge(d, quality_rules.cell_ratios(d, labels.select("doc_id"))),
        "personal data": personal_data.find_personal_data,
        "sketches": paragraph_sketch.compare_edits,
        "mix": source_mixing.mix_sources,
        "tokens": lambda d: token_prefixes.count_tokens(d, WORDS),
        "secrets": lambda d: secret_scan.find_secrets(d, secret_scan.fit(d)),
        "classifier": lambda d: quality_classifier.score_quality(d, quality_classifier.fit(d, labels)),
        "near duplicates": jaccard_join.near_duplicates,
        "languages": lambda d: language_evidence.identify_languages(no_pages(d), *language_evidence.learn_languages(d)),
    }


@pytest.mark.parametrize("name", ["rules", "personal data", "sketches", "mix", "tokens", "secrets", "classifier", "near duplicates", "languages"])
def test_every_row_gets_a_result_and_no_row_gives_none(docs, labels, name):
    run = operators(labels)[name]
    assert run(docs).count() == len(rows())
    assert run(docs.limit(0)).collect() == []


def test_base_measures_match_a_plain_count(docs):
    found = quality_rules.measure(docs.where("doc_id IS NOT NULL")).select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    for text, *got in found:
        words, places, lines = WORD.findall(text or ""), {}, [x for x in (text or "").split("\n") if WORD.search(x)]
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k : k + 3]), []).append(k)
        repeated = {j for p in places.values() if len(p) > 1 for k in p for j in (k, k + 1, k + 2)}
        assert got == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_junk_reads_unlike_trusted_text(spark):
    good = [(k, " ".join(f"plain{(k * j) % 50} text" for j in range(60))) for k in range(1, 40)]
    bad = [(100 + k, " ".join(f"JUNK{(k * j) % 9}!! $$$" for j in range(60))) for k in range(1, 10)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    ratios = quality_rules.cell_ratios(docs, docs.where("doc_id < 40").select("doc_id"))
    score = {r[0]: r[1] for r in quality_rules.judge(docs, ratios).select("row.doc_id", "score").collect()}
    assert min(score[k] for k, _ in good) > quality_rules.LEAST_SCORE > max(score[k] for k, _ in bad)


def test_a_language_with_little_trusted_text_keeps_its_documents(spark):
    text = lambda lang, k: " ".join(f"{lang}{(k * j) % 50} {lang}text" for j in range(60))
    docs = spark.createDataFrame([(100 * n + k, text(lang, k), lang) for n, lang in enumerate(["en", "de", "fr"]) for k in range(1, 40)], "doc_id long, text string, lang string")
    ratios = quality_rules.cell_ratios(docs, docs.where("doc_id < 40 OR doc_id IN (101, 102)").select("doc_id"))  # all English, two German, no French
    assert quality_rules.judge(docs, ratios).agg(F.min("score")).first()[0] > quality_rules.LEAST_SCORE


def test_disguises_map_back_to_the_source():
    for text, found in {
        "to jane (at) example (dot) com now": "jane (at) example (dot) com",
        "jоhn@example.com": "jоhn@example.com",
        "card four one one one 1 one one one one one one one one one one one ok": "four one one one 1 one one one one one one one one one one one",
        "host one nine two dot one six eight dot one dot five is up": "one nine two dot one six eight dot one dot five",
        "card 4111 one one one one 1111 1111 ok": "4111 one one one one 1111 1111",
        "call +1 555 010 four two seven": "+1 555 010 four two seven",
    }.items():
        assert [text[a:b] for a, b, _ in personal_data.disguised(text)] == [found]
    assert personal_data.disguised("we met at noon and left at one.") == []


def test_a_partly_plain_address_is_found_whole(spark):
    # addresses made up for the test
    texts = ["jоhn@example.com", "john (dot) smith@example.com", "john@mail.example (dot) com", "john@example.com"]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        assert f"email:0:{len(text)}" in found[k]["spans"].split(",")
        assert (found[k]["n_email"], found[k]["n_disguised"]) == (1, int(k < 3))


def test_personal_data_equals_plain_patterns():
    draw = np.random.default_rng(8)
    pieces = ["a@b.c", "x_y@z-1.de", "_d@e.f", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+49 (30) 123-4567", "7", " ", "aa", "-", "@b.c", "12345678901234567890", "é"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(draw.choice(pieces, draw.integers(1, 12)))
        found = personal_data.plain(text)
        assert [s[:2] for s in found if s[2] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[:2] for s in found if s[2] == "ip"] == [m.span() for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]


@pytest.mark.parametrize("text", ["1" * 10_000, "a" * 10_000 + "@", " " * 10_000 + "(at)", "a@b.c " * 2_000, "jane (at) example (dot) com " * 1_000])
def test_long_runs_take_time_in_proportion(text):
    import time

    def seconds(t):
        start = time.perf_counter()
        spans.beyond(personal_data.disguised(t), personal_data.plain(t))
        return time.perf_counter() - start

    seconds(text)
    assert min(seconds(text * 8) for _ in range(2)) < 24 * max(min(seconds(text) for _ in range(3)), 0.002)


def test_spans_beyond_others_match_a_plain_count():
    draw = np.random.default_rng(9)
    span = lambda: (int(a := draw.integers(0, 30)), int(a + draw.integers(0, 8)), "x")
    for _ in range(2000):
        found, taken = ([span() for _ in range(draw.integers(0, 8))] for _ in range(2))
        covered, want = {k for a, b, _ in taken for k in range(a, b)}, []
        for a, b, kind in found:
            if set(range(a, b)) - covered:
                covered |= set(range(a, b))
                want.append((a, b, kind))
        assert spans.beyond(found, taken) == want


@pytest.mark.xfail(reason="prose with both words reads like a disguised address")
def test_prose_about_a_dot_is_no_address():
    assert personal_data.disguised("we met at the dot of noon, at one") == []


def test_sketches_tell_common_paragraphs(spark):
    texts = ["\n".join(f"paragraph {k} {j}" for j in range(n)) for k, n in enumerate([1, 4, 90, 400, 0])] + ["same\ntext", "same\ntext"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in paragraph_sketch.compare_edits(docs).collect()}
    share = lambda a, b: len(a & b) / len(a | b) if a | b else 1
    parts = lambda t: set(t.split("\n")) - {""}
    for k, text in enumerate(texts):
        after = texts[(k + 1) % len(texts)]
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert got[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[k]["near_edited"] == pytest.approx(share(parts(text), parts(edited)))
        assert got[k]["near_next"] == pytest.approx(share(parts(text), parts(after)))
    assert got[5]["fingerprint"] == got[6]["fingerprint"]


def test_sketches_that_always_fail_end_in_a_plain_comparison(spark):
    lists = [(1, [5, 5, 7], [7]), (2, [1, 2], [2, 3, 4])]  # 5 twice: no table ever recovers it
    found = paragraph_sketch._differences(spark.createDataFrame(lists, "pair long, a array<long>, b array<long>"), StageStore.fresh(spark, "failing"))
    assert sorted(map(tuple, found.select("pair", "only_a", "only_b").collect())) == [(1, 1, 0), (2, 1, 2)]


def test_the_mix_meets_its_targets(docs):
    mixed = source_mixing.mix_sources(docs).select("*", "row.source")
    for r in mixed.groupBy("source").agg(F.sum(F.expr("whole * words + part")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect():
        assert abs(r["taken"] - r["target"]) <= 1 and r["target"] <= 2 * r["size"]
    taken = mixed.agg(F.sum(F.expr("whole * words + part"))).first()[0]
    assert sum(len(WORD.findall(r[0] or "")) for r in source_mixing.mixed_documents(mixed.drop("source")).select("text").collect()) == taken


def brute_components(texts):
    sets = {}
    for k, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    found = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    found[a] = found[b] = min(found[a], found[b])
    return {k: (len(sets[k]), found[k]) for k in sets}


def test_near_duplicates_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    texts = dict(enumerate(TEXTS))
    for base in range(4):
        words = [f"w{base}x{k}" for k in range(60)]
        for _ in range(20):
            own = list(words)
            for k in draw.integers(0, 60, draw.integers(0, 4)):
                own[k] = f"new{draw.integers(1000)}"
            texts[len(texts)] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicates(docs).collect()} == brute_components(texts)


def test_large_tables_of_texts_are_not_gathered_on_the_driver(spark, capsys):
    for rows, hinted in ((1_000, True), (300_000, False)):
        jaccard_join.broadcast_up_to(spark.range(rows), jaccard_join.BROADCAST_ROWS).explain(True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == hinted


def test_many_near_copies_of_a_short_text(spark):
    words = [f"word{k}" for k in range(40)]
    copies = [(k, " ".join([f"own{k}", *words] if k % 2 else [*words, f"own{k}"])) for k in range(20_000)]
    apart = [(20_000 + k, " ".join(f"{w}of{k}" for w in words)) for k in range(20)]
    docs = spark.createDataFrame(copies + apart, "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {k: 0 if k < 20_000 else k for k in found} and len(found) == 20_020


def test_clusters_beyond_one_part_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_WEIGHT", 600)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 1)
    draw = np.random.default_rng(6)
    shared, texts = [f"common{k}" for k in range(40)], {}
    for family in range(4):
        base = shared + [f"w{family}x{k}" for k in range(14)]
        for _ in range(15):
            own = list(base)
            for k in draw.integers(0, len(base), draw.integers(0, 3)):
                own[k] = f"new{draw.integers(1000)}"
            texts[len(texts)] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicates(docs).collect()} == brute_components(texts)


def test_one_copy_stays_also_under_equal_and_null_ids(spark):
    other = STORY.replace("word", "thing").replace("place", "town")
    rows = [(7, STORY), (7, STORY), (None, STORY), (3, STORY), (None, other), (None, other), (9, "alone here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, STORY), (None, other), (9, "alone here"), (None, None)], key=str)


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_prefix_counts_match_encoding_each_prefix():
    counter, tokenizer = token_prefixes.PrefixCounter(WORDS), load(WORDS)
    for text in [t[:300] for t in TEXTS if t]:
        assert list(counter.counts(text)) == [len(tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
@pytest.mark.parametrize("text", [
    "cafe\u0301s,e\u0301'r\u0301e'rE\u0301x''s\u0301", "か\u3099き\u3099くけこ。漢字か\u3099", "\u1112\u1161\u11ab\u1100\u1173\u11af한글", "İstanbul'İ'LL'l\u0301l",
    "漢字<|endoftext|>漢字<|startoftext|><|endoftext|", "\u0301\u0301a\u0327\u0301<|endoftext|>\u0301b", "न\u093cक\u093c ক\u09c7\u09be", "don'\u0301t I'v\u0323e\u0301 x\n\u0301y",
])
def test_prefix_counts_of_composing_text_and_special_strings(text):
    counter, tokenizer = token_prefixes.PrefixCounter(WORDS), load(WORDS)
    assert list(counter.counts(text)) == [len(tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_long_text_without_spaces_takes_linear_time():
    text = "漢字仮名" * 10_000 + "<|endoftext|>e\u0301" + "漢字、か\u3099" * 10_000
    started = time.monotonic()
    counts = token_prefixes.PrefixCounter(WORDS).counts(text)
    assert counts[-1] == len(load(WORDS).encode(text, add_special_tokens=False).ids)
    assert time.monotonic() - started < 30  # encoding every prefix would take most of an hour


def counted(texts, budgets):
    batch = pa.RecordBatch.from_pydict({"row": pa.array(range(len(texts))), "text": pa.array(texts, pa.string())})
    (found,) = token_prefixes._count(WORDS, budgets, False)([batch])
    return found.to_pydict()


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_cuts_to_a_budget_are_the_longest_prefixes_within_it():
    texts = [t[:200] if t else t for t in TEXTS] + ["  two  spaces ", "cafe\u0301s e\u0301'r\u0301e I'LL", "漢字<|endoftext|>漢字 か\u3099き\u3099", "İstanbul'İ 🇺🇸 <|ENDOFTEXT|>", "H\u0331 h\u0331 don'\u0301t", "a\0b \x1c\x7f! \x1b[0m"]
    budgets, tokenizer = [0, 1, 2, 3, 7, 20], load(WORDS)
    found = counted(texts, budgets)
    for k, text in enumerate(t or "" for t in texts):
        tokens = [len(tokenizer.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert found["n_tokens"][k] == tokens[-1]
        assert [found[f"chars_within_{b}"][k] for b in budgets] == [max(n for n, t in enumerate(tokens) if t <= b) for b in budgets]


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_prefixes_are_counted_only_where_a_budget_runs_out(monkeypatch):
    asked, counts = [], token_prefixes.PrefixCounter.counts
    monkeypatch.setattr(token_prefixes.PrefixCounter, "counts", lambda self, text: asked.append(text) or counts(self, text))
    assert counted(["one two three"] * 50 + ["four " * 30], [20])["chars_within_20"] == [13] * 50 + [100]
    assert asked == ["four"]


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_packing_loses_no_token(docs):
    packed = packing.pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), BYTES, length=64, with_ids=True).toPandas().sort_values(["doc_id", "start"])
    texts = [t or "" for t in TEXTS]
    for k, ids in enumerate(byte_level_ids(texts, BYTES)):
        assert list(ids) == load(BYTES).encode(texts[k], add_special_tokens=False).ids
        assert np.concatenate(list(packed[packed.doc_id == k].ids)).tolist() == [*ids, 0]
    packed = packed.sort_values(["sequence_id", "offset"])
    lengths = packed.groupby("sequence_id").length
    assert (packed.offset == lengths.cumsum() - packed.length).all() and lengths.sum().max() <= 64


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_the_pipeline_writes_token_ids(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "other text")], "doc_id long, text string")
    ids = [r["ids"] for r in corpus_pipeline.pack(spark, docs, "").collect()]
    assert sorted(ids) == sorted([*own, 0] for own in map(list, byte_level_ids(["some text", "other text"], BYTES)))


def test_patterns_hold_every_length():
    counts = {1: 7, 5: 3, 9: 2, 16: 1}
    held = {k: 0 for k in counts}
    for pattern, packs in packing.pack_histogram(counts, 16):
        assert sum(pattern) <= 16
        for length in pattern:
            held[length] += packs
    assert held == counts


def test_secrets_are_found_and_hidden(spark):
    made = [(k, f'some words token = "{hashlib.sha1(str(k).encode()).hexdigest()}" then +1 (555) 010-{1000 + k}') for k in range(60)]  # invented credentials
    docs = spark.createDataFrame([*made, (60, None)], "doc_id long, text string")
    field = secret_scan.fit(docs)
    unseen = 'key "Zk3f9a8b7c6d5e4f3a2b1c0d9e8f7a6b5c4d3e2f" end'
    assert [unseen[a:b] for a, b, _ in field.secrets(unseen)] == [unseen[5:45]]
    hidden = {r[0]: r[1] for r in secret_scan.redact_secrets(docs, field).collect()}
    assert hidden[60] is None and all(hidden[k].startswith('some words [secret]" then +1 (555)') for k in range(60))


def test_short_and_letter_only_secrets_are_tagged(spark):
    # credentials invented for the test
    draw = np.random.default_rng(5)
    word = lambda letters, n: "".join(draw.choice(list(letters), n))
    prose = lambda: " ".join(draw.choice(["the", "house", "stands", "by", "a", "river", "and", "its", "garden"], 30))
    secret = lambda k: word("abcdefghijkmnpqrstuvwxyz23456789", 9) if k % 2 else word("ABCDEFGHIJKLMNOPqrstuvwxyz", 20)
    named = ["password", "secret", "token", "passwd"]
    docs = spark.createDataFrame([(k, f"{prose()} {named[k % 4]}: {secret(k // 4)} {prose()}") for k in range(400)], "doc_id long, text string")
    field = secret_scan.fit(docs)
    for hidden in ("hunter2x9", "KqPzBwMtGxLrDvNsHyCu"):
        text = f"the garden pwd: {hidden} and its river"
        assert [text[a:b] for a, b, _ in field.secrets(text)] == [hidden]


def test_secrets_of_unseen_forms_are_tagged_and_prose_is_not(spark):
    # prose and credentials invented for the test; no pattern covers them and the field has not seen them
    draw = np.random.default_rng(8)
    words = ["the", "house", "stands", "by", "a", "river", "and", "its", "garden", "since", "1998,", "Room", "12", "Wirtschaftswissenschaften", "(555)", "e-mail"]
    prose = lambda: " ".join(draw.choice(words, 60))
    field = secret_scan.fit(spark.createDataFrame([(k, prose()) for k in range(1500)], "doc_id long, text string"))
    forms = ["pwd: {}", "export SMTP_PASS={}", "curl -H 'Authorization: Bearer {}'", "aws_key = {}", "postgres://app:{}@db", "run with {} today"]
    secrets = ["hunter2x9kq", "Gr7tQz81Lm", "Zx81KqLmN0pRtUvW3yAbC", "wJalrXUtnFEMIK7MDENGbPxRfiCYzzKEY9", "m9vQ2rT7x", "sk_test_9aQZt71LmPqW0xKd2"]
    found = 0
    for form, secret in zip(forms, secrets):
        for _ in range(10):
            text = f"{prose()} {form.format(secret)} {prose()}"
            assert not secret_scan.patterned(text)
            found += [text[a:b] for a, b, _ in field.secrets(text)] == [secret]
    assert found >= 54
    assert sum(len(field.secrets(prose())) for _ in range(300)) <= 1


def test_likeliest_tags_equal_every_sequence():
    field, draw = secret_scan.RandomField(), np.random.default_rng(4)
    field.steps = np.where(np.isinf(field.steps), -np.inf, draw.normal(size=(3, 3)))
    for n in range(1, 6):
        local = draw.normal(size=(n, 3))
        score = lambda tags: field.first[tags[0]] + local[range(n), tags].sum() + sum(field.steps[a, b] for a, b in zip(tags, tags[1:]))
        assert field.decode(local) == list(max(itertools.product(range(3), repeat=n), key=score))


def test_classifier_scores_unseen_documents(spark):
    draw = np.random.default_rng(0)
    text = lambda label: " ".join(draw.choice(["sun", "moon", "star"] if label else ["BUY!!", "CHEAP!!", "NOW!!"], 40))
    made = [(k, text(k % 2), k % 2) for k in range(300)]
    docs = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = quality_classifier.fit(docs, docs)
    held = quality_classifier.score_quality(docs, model).where(quality_classifier.held_out("doc_id")).collect()
    assert len(held) > 20 and all((r["score"] > 0.5) == bool(r["doc_id"] % 2) for r in held)


def test_language_evidence_outweighs_a_wrong_declaration(spark):
    docs = spark.createDataFrame([("the cat and the dog of the house " * 20, "en"), ("der hund und die katze im haus " * 20, "de")], "text string, lang string")
    page = lambda lang, text: f"<html lang={lang}><script>the the</script><p>{text}</p></html>"
    pages = [(1, "http://a.example.de/x", page("en", "die katze und der hund im haus " * 9)), (2, "http://b.example.com", page("en", "the dog and the cat " * 9)), (3, None, None)]
    found = language_evidence.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), *language_evidence.learn_languages(docs)).collect()
    assert {r["page_id"]: r["lang"] for r in found if r["page_id"] < 3} == {1: "de", 2: "en"}


def test_every_language_is_learned(spark):
    draw = np.random.default_rng(2)
    text = lambda k: " ".join("".join(chr(97 + (k * 7 + int(c)) % 26) + chr(97 + (k // 26 + int(c)) % 26) for c in draw.integers(0, 3, 3)) for _ in range(200))
    docs = [(f"l{k:03d}", text(k)) for k in range(201) for _ in range(1 + (k < 200))]  # the last one is the rarest
    languages, model = language_evidence.learn_languages(spark.createDataFrame(docs, "lang string, text string"))
    assert len(languages) == 201
    pages = spark.createDataFrame([(k, f"http://h{k}.example.com", f"<p>{text(k)}</p>") for k in (3, 77, 200)], "page_id long, url string, html string")
    found = language_evidence.identify_languages(pages, languages, model).collect()
    assert {r["page_id"]: r["lang"] for r in found} == {3: "l003", 77: "l077", 200: "l200"}


def test_words_are_read_from_sliced_arrays():
    from factorflow.llm.text_batches import words

    column = pa.array(["a b", "c", None, "", " x\n", "é z", "q"] * 3).slice(1, 15)
    got = [bytes(w.data[a:b]).decode() for w in words(column) for a, b in zip(w.starts, w.ends)]
    assert got == [x for t in column.to_pylist() for x in WORD.findall(t or "")]


def test_kept_scores_equal_those_of_every_trait_and_like_words_are_weighed_once(monkeypatch):
    draw = np.random.default_rng(6)
    field, weighed, shape = secret_scan.RandomField(), [], secret_scan._shape
    field.weights = draw.normal(size=field.weights.shape)
    words = ["".join(draw.permutation(list("abcghijk"))) for _ in range(300)]
    text = " = ".join(words) + "  \"Ab9\", é" + "…" * 12 + "x"
    tokens, gaps = secret_scan.split(text)
    sources = secret_scan._sources(tokens, gaps)
    want = [field.weights[secret_scan._hashed(secret_scan._file(text) + sum((t(s[k]) for t, s in zip(secret_scan.TRAITS, sources)), ()))].sum(axis=0) for k in range(len(tokens))]
    seen = []
    monkeypatch.setattr(secret_scan, "_shape", lambda token: weighed.append(token) or shape(token))
    monkeypatch.setattr(field, "decode", lambda local: seen.append(local) or [secret_scan.OUTSIDE] * len(local))
    field.secrets(text)
    assert np.allclose(seen[0], want) and len(weighed) == 3
