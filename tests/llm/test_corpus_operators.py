"""Corpus operators on small made-up documents with odd rows, against brute force."""

import hashlib
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import decontamination, exact_search, licenses, mixing, near_duplicates, quality, repeated_strings, secrets, token_tables, toxicity

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, score string, row string"


def passage(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = passage(1, 120)
    texts = [None, "", "   ", "one", "one", base, base, " ".join([*base.split()[:60], "changed", *base.split()[61:]]), passage(2, 90) + " " + base[:300]]
    texts += [passage(k, 40) for k in range(10, 30)] + [passage(3, 5000)]
    made = [(k, t, ["a", "b", None][k % 3], "en", len(t or ""), "own", None) for k, t in enumerate(texts)]
    return made + [made[9], (None, passage(4, 50), "b", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, rows, nothing):
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {(4, 1, 3, False), (3, 1, 3, True), (5, near_duplicates.shingle_hashes(rows[5][1]).size, 5, True), (0, 0, 0, True)} <= found
    assert {r[2] for r in found if r[0] in (5, 6, 7)} == {5} and {r[2] for r in found if r[0] == 8} == {8}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted({r[0] for r in rows} - {4, 6, 7}, key=str)
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_near_duplicates_link_distant_copies_like_brute_force(spark):
    """Copies of one text, 60 to 97% similar to it, so that many stay apart from the group."""
    draw, base = random.Random(7), passage(5, 150).split()
    texts = [base]
    for k in range(150):
        copy = list(base)
        for at in draw.sample(range(len(base)), 1 + k % 7):
            copy[at] = draw.choice(["other", "word", f"new{k}"])
        texts.append(copy)
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if group[a] != group[b] and 100 * len(left & right) >= 85 * len(left | right):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert 1 < len(set(group)) < len(texts) and found == dict(enumerate(group))


def test_pipeline_keeps_one_of_two_copies_at_82_percent(spark):
    base = passage(6, 104).split()
    copy = [*base[:30], "changed", *base[31:70], "changed", *base[71:]]
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in (base, copy)]
    assert 0.80 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85
    table = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(copy)), (3, passage(8, 90))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, table, "").collect()} == {1, 3}


def test_repeated_strings_match_brute_force(docs, rows, nothing):
    seen, expected = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        expected[doc_id] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(c for k, c in enumerate(data) if k not in gone))
    found = repeated_strings.remove_repeated_strings(docs).collect()
    assert len(found) == len(rows) and any(r.n_removed for r in found)
    assert all((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id] for r in found)
    assert repeated_strings.remove_repeated_strings(nothing).count() == 0


def test_mix_reaches_targets_and_repeats(docs, rows, nothing):
    plan = mixing.plan_mix(docs)
    first = sorted(map(str, plan.collect()))
    assert first == sorted(map(str, mixing.plan_mix(docs.repartition(5)).collect()))
    assert all(r.taken <= 2 * r["size"] for r in plan.collect())
    assert abs(plan.agg(F.sum("taken")).first()[0] / (1.5 * plan.agg(F.sum("size")).first()[0]) - 1) < 0.7
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert mixing.plan_mix(nothing).count() == 0


def test_tokens_round_trip(docs, rows, nothing, scratch_dir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_tables.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(file)
    token_tables.write_token_table(docs, f"{scratch_dir}/all", file)
    table = token_tables.read_token_table(docs.sparkSession, f"{scratch_dir}/all").orderBy("start").collect()
    assert [r.doc_id for r in table] == sorted((r[0] for r in rows), key=lambda k: (k is None, k or 0))
    at = 0
    for r in table:
        text = next(t for i, t, *_ in rows if i == r.doc_id) or ""
        assert r.start == at and r.token_ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        at += len(r.token_ids)
    token_tables.write_token_table(nothing, f"{scratch_dir}/none", file)
    assert token_tables.read_token_table(docs.sparkSession, f"{scratch_dir}/none").count() == 0


def test_search_matches_brute_force(spark):
    draw = random.Random(9)
    vectors = [(k % 70, [float(draw.randint(-3, 3)) / 64 for _ in range(6)]) for k in range(90)]
    odd = [(100, None), (101, [1.0, None]), (102, [float("nan")]), (103, [float("inf")]), (None, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = exact_search.top_by_inner_product(table, F.col("vec_id") % 20 == 0, top=5).collect()
    expected = []
    for k, (query, weights) in enumerate(vectors):
        if query % 20 == 0:
            scores = [(-round(sum(a * b for a, b in zip(weights, other)) * 4096), i) for j, (i, other) in enumerate(vectors) if j != k]
            expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_reparameterised_questions_are_found(spark, nothing):
    question = "a train leaves Lyon with 12 wagons and drives 340 km north while the second train waits for 12 more wagons in Lyon"
    other = question.replace("12", "15").replace("340", "99").replace("Lyon", "Porto")
    mixed_up = question.replace("with 12", "with 15").replace("for 12", "for 77").replace("Lyon with", "Oslo with").replace("340", "12")
    docs = spark.createDataFrame([(1, f"intro words {question} end"), (2, other), (3, mixed_up), (4, passage(5, 80)), (5, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {3, 4, 5}
    assert decontamination.benchmark_leaks(nothing, benchmark).count() == 0


def test_short_and_number_rich_questions_are_found(spark):
    questions = {
        1: "what is the capital of France",
        2: "In 12 by 15 by 18 boxes Anna packs how many red marbles",
        3: "12 plus 15 minus 18 times 3 plus 40 minus 7 times 99 equals 5 or 6",
    }
    docs = [(k, f"{passage(k, 30)} {q}. {passage(k + 50, 30)}") for k, q in questions.items()] + [(4, "what is the capital of Spain"), (5, "12 plus 15 is 27")]
    found = decontamination.benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(questions.items()), "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2), (3, 3)}


def test_questions_in_other_letter_case_are_found(spark):
    question = "A train leaves Lyon with 12 wagons and drives 340 km north while the second train waits for 12 more wagons in Lyon"
    copies = [question.upper(), question.lower(), question.title(), question.upper().replace("12", "15").replace("340", "99"), passage(5, 80)]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(7, question)], "item_id long, text string"))
    assert {(r.doc_id, r.shared_words) for r in found.collect()} == {(k, 23) for k in range(4)}


def test_toxic_words_are_learned_and_held_out_labels_are_not(spark, nothing):
    # Texts are made up for the test.
    rows = [(k, f"{passage(k, 20)} {'you idiot' if k % 4 == 0 else 'fine day'}") for k in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "what an 1d10t")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(5, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all(found[k].predicted == int(k % 4 == 0) and found[k].held_out == (zlib.crc32(str(k).encode()) % 5 == 0) for k in range(200))
    assert found[900].predicted == 0 and found[901].predicted == 1
    assert toxicity.toxicity_scores(nothing, labels).count() == 0


def test_licences_quality_and_secrets_take_odd_rows(spark, docs, rows, nothing):
    assert licenses.license_notices(docs).count() == len(rows)
    labels = spark.createDataFrame([(k, k % 2) for k in range(25)], "doc_id long, quality int")
    scored = quality.quality_scores(docs, labels).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    # The token is made up for the test.
    token = hashlib.sha1(b"made up").hexdigest()
    text = spark.createDataFrame([(1, f'token = "{token}"', "a"), (2, None, None), (3, "a.very.long.address@example.com", "b")], "doc_id long, text string, source string")
    candidates = secrets.secret_candidates(text)
    found = secrets.find_secrets(candidates, candidates.withColumn("secret", F.col("assigned"))).collect()
    assert [r.candidate for r in found] == [token]
    assert secrets.secret_candidates(nothing).count() == 0


def test_one_common_word_is_no_question(spark):
    docs = spark.createDataFrame([(1, "the end of the day"), (2, "the the the the")], "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(7, "the"), (8, "Of the")], "item_id long, text string"))
    assert found.count() == 0
