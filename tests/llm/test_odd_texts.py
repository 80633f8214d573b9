"""Texts of unusual length or wording, and languages with few texts."""

from __future__ import annotations

from sensorspark.llm import language, licenses, toolcalls


def test_words_count_once_however_many_templates_match(spark):
    texts = ["general public license version 3 licensed under the gnu", "cc by nc", "", "cc by",
             "licensed under cc by nc 4.0 and licensed under cc by sa 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base) for r in licenses.scan_licenses(docs).collect()}
    assert got == {0: (9, 1), 1: (3, 1), 2: (0, 0), 3: (2, 1), 4: (15, 2)}


def test_a_long_text_full_of_notices(spark):
    docs = spark.createDataFrame([(1, "general public license " * 20_000)], "doc_id long, text string")
    row = licenses.scan_licenses(docs).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (60_000, 20_000, 0, 59_997)


def test_a_rare_language_is_learned(spark):
    """Invented languages: one has a single text, the other many with copies."""
    rows = [(f"kala mira {i} toru venda {i % 7}", "a") for i in range(3000)] + [("kala mira", "a")] * 2000
    rows += [("zheb zhub quoff grxx", "b")]
    labelled = spark.createDataFrame(rows, "text string, lang string").repartition(7)
    model = language.fit_languages(labelled, rows=50)
    assert model.languages == ["a", "b"]
    docs = spark.createDataFrame([(1, "zhub zhub"), (2, "venda"), (3, "grxx!")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert got == {1: "b", 2: "a", 3: "b"}


def test_unreadable_arguments_are_reported(spark):
    """Tool calls made up for the test: broken escapes, deep nesting, bad JSON, and a sound one."""
    texts = ['{"q": "\\ud83d"}', "[" * 100_000 + "]" * 100_000, '{"q": ', '{"q": "\\ud83d\\ude00"}']
    rows = [(1, 2 * i + turn, role, f"c{i}", "find", text) for i, t in enumerate(texts)
            for turn, role, text in ((0, "call", t), (1, "result", "ok"))]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, call_id string, name string, text string")
    got = {r.call_id: r.error for r in toolcalls.link_tool_calls(messages, {"find": {"q": "string"}}).collect()}
    assert got == {"c0": "arguments hold half a character", "c1": "arguments nested too deeply",
                   "c2": "malformed JSON", "c3": None}
    assert toolcalls.link_tool_calls(messages.limit(0), {}).isEmpty()
