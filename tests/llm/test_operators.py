"""Corpus operators on small made-up texts, with nulls, empty texts, repeated rows and clashing columns."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from strata.llm import (decontamination, language, language_model, mixing, quality, sharding, similarity_join,
                        token_coder, token_files, toxicity, warc)
from strata.llm.storage import archive_folder

SCHEMA = "doc_id long, text string, lang string, source string, score string"
WORDS = "the river runs past old mills and quiet farms where people mend nets in winter light".split()


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS) + str(rng.choice(list("abcdefgh"))) for _ in range(n))


ODD = [(900, None, None, None, None), (901, "", "en", "a", "x"), (902, " \n\t ", "en", "a", None),
       (903, prose(5, 9000), "en", "b", None), (904, "one two", None, "b", None), (905, "one two", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, 60 + i), "en", "ab"[i % 2], None) for i in range(30)]
    return spark.createDataFrame(rows + ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_shards_are_even_and_gapless(docs, empty):
    rows = sharding.shuffled_into_shards(docs, 7).collect()
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(rows) == 36 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {5, 6}
    again = sharding.shuffled_into_shards(docs.repartition(5), 7).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert sharding.shuffled_into_shards(empty, 7).count() == 0


def test_quality_counts_equal_a_plain_count(spark, docs, empty):
    lines = spark.createDataFrame([(1, "a b c a b c\n# x\n# x\n\n| a b c", None, None, None)], SCHEMA)
    found = by_id(quality.judged(docs.unionByName(lines)))
    texts = by_id(docs.unionByName(lines).select("doc_id", "text"))
    for i, row in found.items():
        text = texts[i].text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:]))
        times = Counter(runs)
        again = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(3)}
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(words), len(again), sum(map(len, words))), i
    assert found[1].n_dup_lines == 1 and found[1].n_symbols == 3
    assert found[12].kept and not found[900].kept and not found[901].kept
    assert quality.judged(empty).count() == 0


def test_groups_follow_chains_of_near_copies(spark, docs, empty):
    base = [f"w{i}" for i in range(100)]
    changed = [base[:96] + ["x"] * 1 + base[97:], base[:92] + list("yzuv") + base[96:97] + ["x"] + base[98:]]
    rows = [(50, " ".join(base).upper(), None, None, None), (51, " ".join(changed[0]), None, None, None),
            (52, " ".join(changed[0]), None, None, None), (53, " ".join(changed[1][:60]), None, None, None)]
    everything = docs.unionByName(spark.createDataFrame(rows, SCHEMA))
    sets = {}
    for row in everything.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets[row.doc_id] = set(zip(*(words[k:] for k in range(5)))) if len(words) >= 5 else {tuple(words)} - {()}
    wanted = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            if j > i and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and sets[i]:
                low, high = sorted((wanted[i], wanted[j]))
                wanted = {k: low if v == high else v for k, v in wanted.items()}
    found = by_id(similarity_join.similar_groups(everything))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), wanted[i]) for i in sets}
    assert found[52].component_id == 50 and found[905].component_id == 904 and found[902].component_id == 902
    assert similarity_join.similar_groups(empty).count() == 0


def test_leaks_with_other_names_and_numbers(spark, docs, empty):
    question = ("On Monday the farmer Alice sold 12 baskets of apples at 3 km from town, then Alice walked home with "
                "the money and counted it twice before dinner")
    other = question.replace("Alice", "Bruno").replace("12", "47")
    edited = question.replace("farmer Alice", "farmer Bruno")
    # Alice becomes two people, and no 13 words in a row are the question's.
    mixed_up = edited.replace("Alice", "Clara").replace("12", "47").replace("3 km", "5 km").replace("money", "coins")
    rows = [(i, f"{prose(i, 40)}. {text} {prose(i + 1, 40)}", None, None, None)
            for i, text in ((60, question), (61, other), (62, edited), (63, mixed_up))]
    bench = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    found = by_id(decontamination.leaked_items(docs.unionByName(spark.createDataFrame(rows, SCHEMA)), bench))
    assert {i: r.kind for i, r in found.items()} == {60: "verbatim", 61: "reparameterised", 62: "edited"}
    assert decontamination.leaked_items(empty, bench).count() == 0
    assert decontamination.leaked_items(docs, bench.where("false")).count() == 0


def test_leaks_with_one_of_two_equal_numbers_edited(spark):
    question = ("a farmer has 2 baskets with green apples and then buys 2 baskets with ripe pears at the market before "
                "walking home to share all of the fruit evenly among the many hungry children of the village")
    docs = spark.createDataFrame([(1, question.replace("has 2", "has 3"))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert [(r.kind, r.changed_slots) for r in decontamination.leaked_items(docs, bench).collect()] == [("edited", 1)]


def test_leaks_with_other_names_at_the_start_of_sentences(spark):
    question = "Tom has 5 apples. Anna has 3 pears. Tom gives Anna 2 apples. How many apples does Tom have now?"
    texts = [question.replace("Tom", "Ben").replace("Anna", "Lisa"), question.replace("Tom", "Mary Ann").replace("Anna", "J. Smith"),
             question.lower().replace("tom", "Tom").replace("anna", "Anna")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = by_id(decontamination.leaked_items(docs, bench))
    assert {i: (r.kind, r.changed_slots) for i, r in found.items()} == {
        0: ("reparameterised", 2), 1: ("reparameterised", 2), 2: ("verbatim", 0)}


def test_leaks_of_short_questions(spark):
    texts = ["Quiz: What is the capital of France? Paris.", "What is the capital of Spain?", "Add 2 and 3", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "What is the capital of France?"), (2, "add 2 and 3!"), (3, "Add 2 and 4"), (4, ""), (5, None)]
    found = decontamination.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(row) for row in found.collect()} == {(0, 1, 6, 0, "verbatim"), (2, 2, 4, 0, "verbatim")}


def test_mix_meets_targets(docs, empty):
    rows = mixing.mixed(docs).collect()
    assert len(rows) == 36 and max(r.copies for r in rows) <= 2
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        taken = sum(r.copies * r.size for r in own)
        assert abs(taken - own[0].target) <= max(r.size for r in own)
    assert sorted((r.doc_id, r.copies) for r in mixing.mixed(docs.repartition(3)).collect()) == \
        sorted((r.doc_id, r.copies) for r in rows)
    assert mixing.mixed(empty).count() == 0


def test_languages_and_toxicity(spark, docs, empty):
    # Made-up languages and insults.
    rows = [(i, " ".join(np.random.default_rng(i).choice(w, 30)), lang, None, None) for i in range(100, 160)
            for lang, w in [(("xx", ["zuko", "maki", "toru"]) if i % 2 else ("yy", ["brell", "strom", "gand"]))]]
    labelled = spark.createDataFrame(rows, SCHEMA)
    model = language.train_language_model(labelled.where("doc_id < 140"))
    found = by_id(language.with_language(labelled.unionByName(docs), model))
    assert all(found[i].lang_pred == ("xx" if i % 2 else "yy") for i in range(140, 160))
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert language.with_language(docs, language.train_language_model(empty)).where("lang_pred != 'und'").count() == 0

    insults = [(i, prose(i, 50) + (" you dimwitted blockhead" if i % 2 else ""), i % 2) for i in range(200, 300)]
    train = spark.createDataFrame(insults, "doc_id long, text string, toxic int")
    scored = by_id(toxicity.with_toxicity(train.unionByName(docs.selectExpr("doc_id", "text", "null toxic")),
                                          toxicity.train_toxicity_model(train.where("doc_id < 260"))))
    assert all((scored[i].score > 0.7) == bool(i % 2) for i in range(260, 300))
    assert all(0 <= scored[i].score <= 0.5 for i in (900, 901, 902))
    assert toxicity.train_toxicity_model(train.where("false")).offset < 0


def test_language_model_base_is_exact(docs, empty):
    from pyspark.sql import functions as F
    found = by_id(language_model.scored(docs, F.col("doc_id") % 10 == 0))
    tokens = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) + ["\n"] for r in docs.collect()}
    counts = Counter(w for i, own in tokens.items() if i % 10 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    assert language_model.scored(empty, F.lit(False)).count() == 0


def test_automaton_equals_a_plain_backoff_model(spark, docs):
    from pyspark.sql import functions as F
    again = spark.createDataFrame([(910, prose(3, 63) + " unheard", "en", "a", None)], SCHEMA)  # held out, but its copy is not
    found = by_id(language_model.scored(docs.unionByName(again).repartition(4), F.col("doc_id") % 10 == 0))
    tokens = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) + ["\n"]
              for r in docs.unionByName(again).collect()}
    follows = [Counter(), Counter(), Counter()]
    states = [Counter(), Counter(), Counter()]
    for i, own in tokens.items():
        for k in range(len(own) if i % 10 else 0):
            for order in range(3):
                state = tuple((["\n", "\n"] + own)[k + 2 - order:k + 2])
                states[order][state] += 1
                follows[order][state + (own[k],)] += 1
    for i, own in tokens.items():
        score = 0
        for k, word in enumerate(own):
            p = (follows[0][word,] + 0.1) / (states[0][()] + 0.1 * (len(follows[0]) + 1))
            for order, share in zip((1, 2), language_model.SMOOTHING):
                state = tuple((["\n", "\n"] + own)[k + 2 - order:k + 2])
                p = (follows[order][state + (word,)] + share * p) / (states[order][state] + share)
            score += math.log10(p)
        assert found[i].score == pytest.approx(score), i
    assert found[910].held_out and found[910].score > found[910].base_score
    untrained = language_model.scored(docs, F.lit(True)).collect()
    assert len(untrained) == 36 and {(r.train_tokens, r.n_known, r.score) for r in untrained} == {(0, 0, 0.0)}


def test_token_coder_round_trip_and_damage():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(0, int), np.array([65535]), rng.integers(0, 65536, 5000), rng.zipf(1.4, 9000) % 50257, np.zeros(3000, int)):
        assert np.array_equal(token_coder.decode_ids(token_coder.encode_ids(ids)), ids)
    data = bytearray(token_coder.encode_ids(rng.zipf(1.4, 5000) % 50257))
    data[-100] ^= 1
    with pytest.raises(ValueError):
        token_coder.decode_ids(bytes(data))


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    odd = spark.createDataFrame([(70, "a  b  c it's\n\n x 's <|endoftext|> \U0001f600 é", None, None, None)], SCHEMA)
    rows = docs.unionByName(odd)
    found = by_id(token_files.read_token_files(token_files.write_token_files(rows, archive_folder(spark, "test"), path)))
    tokenizer, start = Tokenizer.from_file(path), 0
    for row in sorted(rows.collect(), key=lambda r: r.doc_id):
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0], "<u4")
        got = found[row.doc_id]
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), row.doc_id
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(empty, archive_folder(spark, "test"), path)).count() == 0


def test_archives_store_equal_payloads_once(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "short"), (4, "u", "short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.archived(pages, archive_folder(spark, "test"))
    found = {int(r.page_id): r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", "2"), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert all(r.payload_bytes == len((rows[i - 1][2] or "").encode()) for i, r in found.items())
    assert found[1].payload_digest == hashlib.sha1(long.encode()).hexdigest() and bytes(found[2].payload) == long.encode()
    assert [r.page_id for r in warc.read_records(index.where("page_id = '3'")).collect()] == ["3"]
    assert warc.archived(pages.where("false"), archive_folder(spark, "test")).count() == 0
