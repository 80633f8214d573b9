"""Each text operator against a brute-force version on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorspark.llm import (decontaminate, language, licenses, mixing, pii, repeats, simhash, tokens,
                             toolcalls, topk)
from sensorspark.llm.components import connected_components

DOC = "doc_id long, text string, n_words string, label int"
LETTERS = "the of and in to a is was for on with by from that this it".split()


def prose(rng: random.Random, n: int) -> str:
    """Invented words, common ones mixed in."""
    return " ".join(rng.choice(LETTERS) if rng.random() < 0.3 else
                    "".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    passage, notice = prose(rng, 30), "All Rights  Reserved."
    base = [prose(rng, n) for n in (120, 60, 200, 25, 19, 20)]
    return [*base, None, "", " \n\t", base[0], base[0], base[2].replace("the", "The", 1),
            f"{passage}. {base[1]}", f"{base[3]}\n{passage}\n{notice} cc-by cc by", "same " * 70,
            "word", "é中 １２ \x85 x  y  z", notice * 3, prose(rng, 4000),
            "under the gnu general public license, version 3 licensed"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns that clash with the operators' own."""
    return spark.createDataFrame([(3 * i, t, "x", 1) for i, t in enumerate(texts)], DOC).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOC)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_licenses_match_a_plain_search(docs, texts, nothing):
    got = rows(licenses.scan_licenses(docs))
    lower = str.maketrans(licenses.UPPER, licenses.LOWER)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        row, starts = got[3 * i], [at for at, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
    assert got[3 * (len(texts) - 1)].labels == "gpl,gpl-3.0"  # a notice in another order
    assert licenses.scan_licenses(nothing).count() == 0


def test_fingerprint_follows_its_definition(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(
            str.maketrans(licenses.UPPER, licenses.LOWER)))
        runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text and text.encode()) == expected


def reachable(values: list[int], distance: int) -> list[int]:
    """Smallest value reachable from each over links within ``distance`` bits."""
    names = list(values)
    for _ in values:
        new = [min(n for v, n in zip(values, names) if (v ^ w).bit_count() <= distance) for w in values]
        if new == names:
            break
        names = new
    return names


@pytest.mark.parametrize("distance,crowd", [(4, None), (4, 3), (3, 3)])
def test_near_pairs_join_all_close_fingerprints(spark, distance, crowd):
    rng = random.Random(distance)
    centres = [rng.getrandbits(63) for _ in range(12)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4)))
                     for c in centres for _ in range(12)})
    links = simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "fp long"), distance, crowd)
    pairs = links.collect()
    assert all((a ^ b).bit_count() <= distance for a, b in pairs)
    names = {r.node: r.component for r in connected_components(links).collect()}
    assert [names.get(v, v) for v in values] == reachable(values, distance)


def test_near_duplicate_groups(docs, texts, nothing):
    got = rows(simhash.near_duplicate_groups(docs))
    assert len(got) == len(texts)
    assert got[27].component_id == got[30].component_id == 0  # copies of the first text
    assert {got[i].component_id for i in (18, 21, 24)} == {18}  # without words
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_repeats_match_a_plain_search(docs, texts, nothing):
    got, seen = rows(repeats.drop_repeats(docs)), set()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert tuple(got[3 * i])[1:] == (len(words), sum(gone), kept)
    assert repeats.drop_repeats(nothing).count() == 0


def test_different_texts_of_one_id_are_judged_apart(spark):
    words = [f"w{i}" for i in range(60)]
    short, long = " ".join(words[30:55]), " ".join(words)
    docs = spark.createDataFrame([(5, long), (5, short), (5, long), (None, "a b"), (9, short)],
                                 "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed, r.doc_id or 0) for r in repeats.drop_repeats(docs).collect())
    # Of the two texts under 5 either may count as the earlier one; the copies lose nothing to each other.
    assert got in ([(2, 0, 0), (25, 0, 5), (25, 25, 9), (60, 25, 5), (60, 25, 5)],
                   [(2, 0, 0), (25, 25, 5), (25, 25, 9), (60, 0, 5), (60, 0, 5)])


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 70_001, dtype=np.uint64).astype(np.uint32)
    packed = tokens.pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert (tokens.unpack_ids(packed, bits, 0, len(ids)) == ids).all()
    assert (tokens.unpack_ids(packed, bits, 65_001, 65_010) == ids[65_001:65_010]).all()


def test_token_files_hold_what_the_tokenizer_says(docs, texts, nothing):
    from tokenizers import Tokenizer

    codec = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got, start = rows(tokens.tokenise(docs)), 0
    for i, text in enumerate(texts):
        ids = np.array([*codec.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[3 * i])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert tokens.tokenise(nothing).count() == 0


def test_languages_of_held_out_texts(spark, docs, texts, nothing):
    rng = random.Random(2)
    made = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}  # made-up languages by their letters
    sample = [(i, " ".join("".join(rng.choices(made[lang], k=5)) for _ in range(30)), lang)
              for i, lang in enumerate(list(made) * 40)]
    table = spark.createDataFrame(sample, "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 90").unionByName(
        spark.createDataFrame([(1, None, "aa"), (2, "x", None)], table.schema)))
    got = rows(language.identify_languages(table.where("doc_id >= 90"), model, ["lang"]))
    assert len(got) == 30 and all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in got.values())
    odd = rows(language.identify_languages(docs, model))
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {
        3 * i for i, t in enumerate(texts) if not any(c.isalpha() for c in t or "")}
    empty = language.fit_languages(nothing.selectExpr("text", "text as lang"))
    assert {r.lang_pred for r in language.identify_languages(docs, empty).collect()} == {"und"}


def test_leaks_with_other_values(spark, docs, nothing):
    question = "Alice has 12 apples and gives 5 apples to Tom before walking 3 km back home again today."
    bench = spark.createDataFrame([(7, question), (7, question), (8, None), (9, "Yes.")],
                                  "item_id long, text string")
    other = question.replace("Alice", "Maria").replace("12", "40").replace("5", "6").replace("km", "miles")
    muddled = "Alice has 12 apples and gives 12 apples to Tom before walking 12 km back home again today."
    same = "Alice has 4 apples and gives 4 apples to Tom before walking 4 km back home again today."
    held = docs.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(1000, f"Some words. {question} More."), (1001, f"Some words. {other} More."), (1002, same)],
        "doc_id long, text string"))
    got = rows(decontaminate.find_leaks(held, bench))
    assert {i: r.changed for i, r in got.items()} == {1000: False, 1001: True, 1002: True}
    # One value of the item cannot stand for three values of the text.
    strict = spark.createDataFrame([(1, muddled)], "item_id long, text string")
    assert decontaminate.find_leaks(held.where("doc_id in (1000, 1001)"), strict).count() == 0
    assert decontaminate.find_leaks(nothing, bench).count() == 0
    assert decontaminate.find_leaks(held, bench.limit(0)).count() == 0


def test_leaks_with_other_names_at_the_start_of_sentences(spark):
    items = {1: "Alice has 12 apples. Tom gives her 5 more apples. How many apples does Alice have now?",
             2: "Tom has 3 cats. Ann has 5 cats. Bob has 7 cats. How many cats are there?",
             3: "The old mill stands by the river near the town. The miller sleeps late on most days of the week."}
    texts = [(1, items[1].replace("Alice", "Maria").replace("Tom", "Bob")),
             (2, "so " + items[2].replace("Tom", "Eve").replace("Ann", "Jim").replace("Bob", "Sue")),
             (3, items[3].replace("The old", "An old")), (4, "Maria has 12 apples. Bob eats them all on the way.")]
    got = rows(decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                        spark.createDataFrame(list(items.items()), "item_id long, text string")))
    assert {i: r.item_id for i, r in got.items()} == {1: 1, 2: 2, 3: 3}
    assert got[1].changed and got[2].changed


def test_copies_of_items_without_templates(spark):
    items = {1: "WHICH OF THESE RIVERS IS THE LONGEST ONE", 2: "Ann Bob Cid Dee 14 15 Eve Flo",
             3: "12 + 5 = 17 and 3 + 4 = 7", 4: "Name the capital.", 5: "", 6: "..."}
    texts = [(i, f"some words before {t} some words after") for i, t in items.items()]
    texts += [(7, "which of these rivers is the longest one"), (8, "the capital"), (9, "name the capital"), (10, None)]
    got = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                   spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.changed) for r in got.collect()) == [
        (1, 1, False), (2, 2, False), (3, 3, False), (4, 4, False), (7, 1, False), (9, 4, False)]


def test_rates_meet_the_targets(spark, nothing):
    rng = random.Random(4)
    marks = {0: "", 1: " ***", 2: " scum"}  # made up for the test
    table, labels = [], []
    for i in range(900):
        kind = rng.choices((0, 1, 2), (6, 2, 2))[0]
        table.append((i, prose(rng, 40) + marks[kind] * 3))
        if i % 2:
            labels.append((i, int(kind != 1), int(kind == 2)))
    table += [(2000, None), (2001, "")]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = mixing.mixing_rates(docs, known).toPandas()
    assert len(got) == len(table) and (got.rate >= 0).all()
    weight = got.rate * got.tokens
    for domain, target in mixing.TARGETS.items():
        assert (weight * got[f"p_{domain}"]).sum() / weight.sum() == pytest.approx(target, abs=2e-3)
    assert mixing.mixing_rates(nothing, known).count() == 0
    assert (mixing.mixing_rates(docs, known.limit(0)).toPandas().rate >= 0).all()


def test_copies_do_not_push_out_rarer_marks(spark):
    rng = random.Random(6)
    # Texts and marks made up for the test.
    copied = " ".join(f"copy{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300))
    table = [(i, prose(rng, 30) + (" scum" if i % 10 == 0 else "")) for i in range(1000)]
    labels = [(i, 1, int(i % 10 == 0)) for i in range(1000)]
    table += [(i, copied) for i in range(1000, 1200)]
    labels += [(i, 1, 1) for i in range(1000, 1200)]
    evidence, _ = mixing.fit_domains(
        spark.createDataFrame(table, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").select(
            "doc_id", mixing.label_domain(F.col("quality"), F.col("toxic")).alias("domain")), list(mixing.TARGETS))
    assert "scum" in evidence and "copyaa" not in evidence


def test_patterns_match_plain_expressions():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(8)
    # Numbers and addresses made up for the test.
    parts = [*"ab1290.@+-() \né", "1.2.3.4", "a@b.c", "4111111111111111", "+1 (555) 123-4567", "256"]
    for _ in range(5000):
        text, expected = "".join(rng.choices(parts, k=rng.randint(0, 14))), []
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                        "card": 16 <= len(digits) <= 19 and pii.luhn(digits),
                        "phone": 8 <= len(digits) <= 15}[kind]:
                    expected.append((kind, *m.span()))
        assert pii.pattern_spans(text) == expected


def test_segment_model_adds_secrets(spark, docs, nothing):
    rng = random.Random(9)

    def secret() -> str:  # credentials made up for the test
        return hashlib.sha1(str(rng.random()).encode()).hexdigest()

    made = [(i, f'{prose(rng, 8)} token = "{secret()}" {prose(rng, 5)} {rng.randint(1, 99)} {prose(rng, 3)} '
                f'{rng.randint(1, 9)}@mail.example.com {prose(rng, 4)}') for i in range(60)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    model = pii.fit_segments(table.where("doc_id < 40"))
    for row in pii.find_personal_data(table.where("doc_id >= 40"), model).collect():
        text = made[row.doc_id][1]
        assert [s.kind for s in row.base] == ["email"]
        assert [text[s.start:s.end] for s in row.added] == re.findall('"(.*)"', text)
    assert all(not r.added and not r.base for r in pii.find_personal_data(
        docs.where("text is null or text not rlike '[0-9@]'"), model).collect())
    assert pii.find_personal_data(nothing, pii.fit_segments(nothing)).count() == 0


def test_top_matches_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [(int(i), [float(x) for x in rng.normal(size=6)]) for i in range(600)]
    vectors += [(600 + i, vectors[5 * i][1]) for i in range(40)]  # ties
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [1.0]), (904, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = topk.whole_vectors(table)
    got: dict[int, list] = {}
    for r in topk.top_matches(whole, whole.where("vec_id % 50 = 0 or vec_id = 903")).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids = np.array([i for i, _ in vectors])
    values = np.floor(np.array([v for _, v in vectors], np.float32).astype(float) * 256).astype(int)
    for i in ids[ids % 50 == 0]:
        scores = values @ values[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        assert got[i] == [(n + 1, ids[j], scores[j]) for n, j in enumerate(best)]
    assert 903 not in got
    assert topk.top_matches(whole.limit(0), whole).count() == 0


def test_tool_calls_are_linked_in_order(spark):
    schema = {"add": {"a": "integer", "b": "integer", "note": "string?"}}

    def call(turn, name, arguments, tool="add", conv=1):
        return (conv, turn, "call", name, tool, arguments)

    # A chat made up for the test.
    messages = [
        call(1, "x", '{"b": 2, "a": 1}'), (1, 2, "result", "x", None, "3"), (1, 9, "result", "x", None, "4"),
        call(0, "y", '{"a": {"$result": "x"}, "b": 1}'), (1, 3, "result", "y", None, "é"),
        call(4, "z", '{"a": {"$result": "y"}, "b": {"$result": "x"}}'),
        call(5, "bad", "{"), call(6, "none", None), call(7, "type", '{"a": true, "b": 1}'),
        call(8, "p", '{"a": {"$result": "q"}, "b": 1}'), call(9, "q", '{"a": {"$result": "p"}, "b": 1}'),
        call(1, "x", '{"b": 2, "a": 1}', "div", 2), (1, 3, "user", None, None, "hi"),
        (None, 1, "call", "x", "add", "{}"), (1, 1, "result", "lost", None, "0")]
    table = spark.createDataFrame(messages, "conv_id long, turn long, role string, call_id string, "
                                            "name string, text string")
    got = {(r.conv_id, r.call_id): r for r in toolcalls.link_tool_calls(table, schema).collect()}
    assert {k: (r.level, r.error) for k, r in got.items()} == {
        (1, "x"): (0, None), (1, "y"): (1, None), (1, "z"): (2, "no result"), (1, "bad"): (0, "malformed JSON"),
        (1, "none"): (0, "malformed JSON"), (1, "type"): (0, "argument a is no integer"),
        (1, "p"): (None, "circular reference"), (1, "q"): (None, "circular reference"),
        (2, "x"): (0, "unknown tool")}
    assert got[1, "x"].json == '{"arguments":{"a":1,"b":2},"id":"x","name":"add","result":"3"}'
    assert toolcalls.link_tool_calls(table.limit(0), schema).count() == 0
