"""Corpus jobs on small made-up texts, against plain Python versions and planted cases."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from playfacts.llm import (
    curriculum,
    decontamination,
    languages,
    near_duplicates,
    ngram_model,
    quality_rules,
    repeated_passages,
    token_counts,
    toxicity,
    warc_fixity,
    words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `end` string, id string"


def prose(seed, n):
    rng = random.Random(seed)
    return [rng.choice("bcdfglmnprst") + rng.choice("aeiou") + rng.choice("bcdfglmnprst") + rng.choice("aeiou") + rng.choice("xyz") for _ in range(n)]


def table(spark, texts, source="s"):
    """Texts with ids from 0, and extra columns whose names could clash."""
    rows = [(i, t, "en", source, len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "one", "é漢🙂", "word " * 3000, "a b c d e"]


def test_near_duplicates_group_equal_and_edited_texts(spark):
    base, other = prose(1, 200), prose(2, 200)
    edited = base.copy()
    edited[100] = "changed"
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(
        table(spark, [" ".join(t) for t in (base, other, edited, base, base[:100] + other[:100])] + ODD)).collect()}
    assert [got[i] for i in range(5)] == [0, 1, 0, 0, 4]
    assert [got[i] - 5 for i in range(5, 13)] == [0, 1, 2, 3, 3, 5, 6, 7]


def edited(text, seed, n):
    rng, text = random.Random(seed), list(text)
    for at in rng.sample(range(len(text)), n):
        text[at] = f"w{rng.random()}"
    return text


def test_near_duplicates_meet_among_many_texts_that_only_just_differ(spark):
    base, order = prose(50, 200), list(range(300))
    random.Random(1).shuffle(order)
    texts = {}
    for i in range(150):  # two similar texts each, all edited from one
        own = edited(base, i, 5)
        texts[order[2 * i]], texts[order[2 * i + 1]] = " ".join(own), " ".join(edited(own, 1000 + i, 2))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(table(spark, [texts[i] for i in range(300)])).collect()}
    assert got == {i: min(pair) for pair in zip(order[::2], order[1::2], strict=True) for i in pair}


def test_near_duplicates_meet_however_often_their_shingles_recur(spark):
    pairs = [[" ".join(part * n + rest) for n in (1, 60)] for part, rest in ((prose(4000 + i, 6), prose(5000 + i, 60)) for i in range(200))]
    got = near_duplicates.near_duplicates(table(spark, [t for pair in pairs for t in pair])).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(400)}


def test_near_duplicates_fill_their_buckets_once(spark, monkeypatch):
    kept, store = [], near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", lambda df: kept.append(df.columns) or store(df))
    near_duplicates.near_duplicates(table(spark, [" ".join(prose(1, 50))] * 2))
    assert ["no", "band", "id", "size"] in kept


def test_repeated_passages_are_found_and_cut_once(spark):
    passage = prose(3, 60)
    texts = [" ".join(prose(10 + i, 80) + passage + prose(20 + i, 80)) for i in range(3)] + [" ".join(passage[:45])]
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(table(spark, texts)).collect()}
    assert sorted(found) == [0, 1, 2]
    for doc, row in found.items():
        (span,) = row.spans
        assert span.start in (79, 80) and span.end in (140, 141)
        assert len(row.copies) == (doc > 0)
    cut = {r.doc_id: r for r in repeated_passages.cut_repeats(table(spark, texts + ODD)).collect()}
    assert sorted(cut) == list(range(12))
    assert cut[0].text == texts[0] and cut[4].text is None
    assert len(cut[1].text.split()) in (159, 160) and cut[1].n_chars == len(cut[1].text)


def test_passages_are_found_around_a_phrase_that_others_share(spark):
    phrase, texts = prose(30, 40), []
    for i in range(120):  # each notice of 56 words is in two documents, its middle in all
        notice = prose(700 + i % 60, 8) + phrase + prose(800 + i % 60, 8)
        texts.append(" ".join(prose(900 + i, 30) + notice + prose(1100 + i, 30)))
    docs = table(spark, texts)
    for parts in (1, 7):
        found = {r.doc_id: r for r in repeated_passages.repeated_passages(docs.repartition(parts, "doc_id")).collect()}
        assert sorted(found) == list(range(120))
        for doc, row in found.items():
            ((start, end),) = row.spans
            assert start in (29, 30) and end in (86, 87) and row.others == [(doc + 60) % 120]
            assert row.copies == (row.spans if doc >= 60 else [])


def test_quotes_of_benchmark_items_survive_edits(spark):
    item, rest = prose(4, 40), prose(5, 300)
    edited = [w.upper() + "," if i % 3 == 0 else w for i, w in enumerate(item)]
    edited[10], edited[25] = "other", "words"
    texts = [" ".join(rest[:150] + item + rest[150:]), " ".join(rest[:20] + edited + rest[20:]), " ".join(rest), " ".join(item[:12] + rest)]
    bench = spark.createDataFrame([(7, " ".join(item), 1), (8, None, 1), (9, "a b", 1)], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_quotes(table(spark, texts + ODD), bench).collect()}
    assert sorted(got) == [(0, 7), (1, 7)]
    assert got[0, 7].score == 1 and got[0, 7].end_word == 189 and 0.8 < got[1, 7].score < 1


def test_quotes_are_found_wherever_their_edits_lie(spark):
    rng, texts, items = random.Random(12), [], [prose(400 + i, 21 + i % 30) for i in range(60)]
    for i, item in enumerate(items):
        step, n = (3, len(item) // 3) if i % 3 == 0 else (1, len(item) * (15 + 5 * (i % 3)) // 100)
        edits = range(2, len(item), step) if step == 3 else rng.sample(range(len(item)), n)
        edited = [f"edit{i}x{k}" if k in edits else w for k, w in enumerate(item)]
        texts.append(" ".join(prose(500 + i, 40) + edited + prose(600 + i, 40)))
    verbatim = [" ".join(item) for item in items[::2]]
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.benchmark_quotes(table(spark, texts + verbatim), bench).collect()}
    assert set(got) == {(i, i) for i in range(60)} | {(60 + i // 2, i) for i in range(0, 60, 2)}
    assert all(got[60 + i // 2, i] == 1 for i in range(0, 60, 2))


def test_mix_meets_targets_to_the_word(spark):
    docs = table(spark, ["w " * n for n in range(1, 60)]).withColumn("source", F.when(F.col("doc_id") % 7 < 5, "big").when(F.col("doc_id") % 7 == 5, "small"))
    rows = curriculum.mix(docs, curriculum.word_count("text")).select("row.*", "size", "source_size", "target", "taken").collect()
    assert len(rows) == 59 and all(r.taken <= 2 * r.size for r in rows)
    for source in ("big", "small", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert own[0].target <= 2 * own[0].source_size == 2 * sum(r.size for r in own)
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(r.size for r in rows)) <= 2
    times = [r.training_time for r in curriculum.training_order(docs).collect()]
    assert times == sorted(times) and 0 <= times[0] and times[-1] <= 1
    assert len(curriculum.mix(table(spark, ODD), curriculum.word_count("text")).collect()) == len(ODD)


def test_quality_ledger_matches_plain_counts(spark):
    texts = ["a b c a b c a b c x", "one\none\n \n \ntwo #$ % <|> |", "A B C!!! D\x0bE", *ODD]
    for r in quality_rules.ledger(table(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        phrases = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        again = {k for i, p in enumerate(phrases) if phrases.count(p) > 1 for k in (i, i + 1, i + 2)} if len(own) < 100 else range(len(own))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(again))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert bool(r.failed & 1) == (len(own) < 50)
    report = {r.rule: r.fail for r in quality_rules.ablations(quality_rules.ledger(table(spark, texts)), "base").collect()}
    assert report["too few words"] == len(texts) - 1


def test_token_counts_equal_the_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, parts = random.Random(6), ["'", "s", "re", "ll", " ", "  ", "\n", "a", "É", "漢", "🙂", "1", "²", "!", "<|endoftext|>", " ", "don't"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(2000)] + ODD
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = sorted(token_counts.count_tokens(table(spark, texts), path).collect())
    assert [r.n_tokens for r in rows] == want
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]


def test_language_spans_follow_a_change_of_language(spark):
    english = "the weather was fine and they went out with their friends this morning".split()
    german = "der hund schläft heute nicht und die kinder spielen auf der straße".split()
    rng = random.Random(7)
    learn = [(" ".join(rng.choices(ws, k=40)), lang) for ws, lang in ((english, "en"), (german, "de")) for _ in range(20)]
    learn += [("привет мир как дела", "ru"), (None, "en"), ("x", None)]
    model = languages.fit(spark.createDataFrame(learn, "text string, lang string"))
    mixed = " ".join(english + german + english)
    rows = sorted(languages.label_spans(table(spark, [mixed, "мир", "123 …", *ODD]), model).collect())
    assert [(s.start, s.lang) for s in rows[0].spans] == [(0, "en"), (13, "de"), (25, "en")]
    assert [r.lang for r in rows[:6]] == ["en", "ru", "und", "und", "und", "und"]


def test_symbols_have_no_language_at_any_length(spark):
    model = languages.fit(spark.createDataFrame([("the cat sat", "en"), ("привет мир", "ru")], "text string, lang string"))
    texts = ["🙂" * 12, "— … " * 30, "12 🙂 " * 500, "— … " * 30 + "мир"]
    assert [r.lang == "und" for r in sorted(languages.label_spans(table(spark, texts), model).collect())] == [True, True, True, False]


def test_best_path_equals_trying_all_paths():
    rng = np.random.default_rng(8)
    score, first = rng.normal(size=(12, 3)) * 3, np.array([0, 5, 5, 12])
    path = languages.best_path(score, first, 2.0)
    for a, b in ((0, 5), (5, 12)):
        value = lambda p: sum(score[a + i, x] for i, x in enumerate(p)) - 2.0 * sum(x != y for x, y in zip(p, p[1:]))
        assert np.isclose(value(path[a:b]), max(value(p) for p in np.ndindex(*[3] * (b - a))))


def test_toxicity_learns_marked_words(spark):
    # The insults and the texts are made up for the test.
    bad = ["zorgle", "flimp", "grubnut"]
    texts = [" ".join(prose(i, 60) + [bad[i % 3]] * (i % 4 == 0)) for i in range(400)]
    docs = table(spark, texts + ODD)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, toxicity.fit(docs, labels)).collect()}
    assert len(scores) == 408 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400))


def test_texts_stay_when_no_label_tells_them_apart(spark, monkeypatch):
    docs = table(spark, [" ".join(prose(i, 40)) for i in range(20)])
    labels = spark.createDataFrame([(i, 1) for i in range(1000, 1200)], "doc_id long, toxic int")
    for given in (labels, labels.where("false"), docs.selectExpr("doc_id", "1 as toxic")):
        assert toxicity.without_toxic(docs, given).count() == 20
    # Labels of other documents don't use up the limit.
    monkeypatch.setattr(toxicity, "MAX_LABELLED", 20)
    own = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    fitted = [toxicity.fit(docs, given) for given in (own, own.union(labels))]
    assert np.isfinite(fitted[0].weights).all() and np.allclose(fitted[0].weights, fitted[1].weights, atol=1e-3)


def test_model_counts_and_scores(spark):
    texts = ["The cat sat", "the cat ran", "a dog", *ODD]
    docs = table(spark, texts).withColumn("training", F.col("doc_id") != 1)
    rows = {r.doc_id: r for r in ngram_model.score_texts(docs).collect()}
    assert len(rows) == len(texts) and (rows[1].n_tokens, rows[1].n_known) == (4, 3)
    total = sum(len((t or "").split()) + 1 for i, t in enumerate(texts) if i != 1)
    assert rows[0].train_tokens == total and all(r.score < 0 for r in rows.values())


@pytest.mark.parametrize("n", [0, 1, 2, 3, 1000])
def test_elias_fano_round_trip(n):
    values = np.sort(np.random.default_rng(n).integers(0, 1 << 64, n, dtype=np.uint64))
    assert (ngram_model.from_elias_fano(ngram_model.elias_fano(values), n) == values).all()


def test_audit_finds_planted_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "y" * (i * 37 % 5000)) for i in range(3000)] + [(None, None, None)], "page_id long, url string, html string")
    records = warc_fixity.placed_hashes(warc_fixity.archive_records(pages)).cache()
    assert warc_fixity.audit(records, records).count() == 0
    lost, changed = records.orderBy("archive", "offset").select("archive", "offset").collect()[100:2200:2000]
    at = lambda r: (F.col("archive") == r.archive) & (F.col("offset") == r.offset)
    replica = records.where(~at(lost)).withColumn("hash", F.when(at(changed), warc_fixity.record_hash(F.lit(b"?"))).otherwise(F.col("hash")))
    assert sorted(map(tuple, warc_fixity.audit(records, replica).collect())) == sorted([(*lost, "missing"), (*changed, "changed")])


def test_words_do_not_depend_on_their_neighbours():
    texts = words.texts_of(pa.array(["ab cd", None, "", "cd", " x\x0by "]))
    (part,) = words.slices(texts)
    assert part.doc.tolist() == [0, 0, 3, 4, 4]
    hashes = part.hashes()
    assert hashes[1] == hashes[2] and len(set(hashes.tolist())) == 4


def test_texts_that_share_an_id_are_separate_documents(spark, sf001):
    a, b, c = (" ".join(prose(i, 60)) for i in (40, 41, 42))
    docs = spark.createDataFrame([(1, a), (1, b), (1, b), (2, b), (3, a), (4, c), (4, c)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()
    assert sorted(map(tuple, kept)) == sorted([(3, a), (2, b), (4, c)])
    alone = corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id = 1"), sf001).collect()
    assert sorted(map(tuple, alone)) == sorted([(1, a), (1, b)])


def test_pipeline_stages_accept_empty_tables(spark, sf001):
    docs = table(spark, ["x"]).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


def plain_repeats(texts):
    """Words that lie in a passage of 50 words found twice, by all passages."""
    found = {}
    for doc, text in enumerate(texts):
        for at in range(len(text) - 49):
            found.setdefault(tuple(text[at : at + 50]), []).append((doc, at))
    marked = {}
    for places in found.values():
        for doc, at in places if len(places) > 1 else []:
            marked.setdefault(doc, set()).update(range(at, at + 50))
    return marked


def test_repeated_passages_equal_a_search_of_all_passages(spark):
    rng = random.Random(17)
    shared = [prose(2000 + i, n) for i, n in enumerate([42, 49, 50, 51, 60, 75, 120])]
    texts = []
    for i in range(150):
        text = prose(3000 + i, rng.randrange(60))
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            cut = rng.randrange(len(part) // 2)
            text = text + part[cut if rng.random() < 0.5 else 0 :] + prose(rng.randrange(10**6), rng.randrange(40))
        texts.append(text)
    want = plain_repeats(texts)
    rows = repeated_passages.repeated_passages(table(spark, [" ".join(t) for t in texts]).repartition(4)).collect()
    assert {r.doc_id: {w for s in r.spans for w in range(s.start, s.end)} for r in rows} == want


def test_a_common_phrase_is_no_repeated_passage(spark):
    phrase = " ".join(prose(40, 42))
    word = lambda k: F.concat(F.lit("w"), F.hex(F.xxhash64("doc_id", F.lit(k))))
    around = [F.concat_ws(" ", *(word(k) for k in range(lo, lo + 12))) for lo in (0, 50)]
    docs = spark.range(60_000).withColumnRenamed("id", "doc_id").select("doc_id", F.concat_ws(" ", around[0], F.lit(phrase), around[1]).alias("text"))
    assert repeated_passages.repeated_passages(docs).collect() == []
