"""Phrase and token counts against plain versions, odd texts included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from sensorspark.llm import collocations, token_counts

SCHEMA = "doc_id long, text string, lang string, n long, words string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[str | None, str | None]]:
    """Invented texts: phrases of different strength among random words, and odd ones."""
    rng = random.Random(11)
    phrases = ["New York", "as far as", "in the long run", "of the", "é ß", "İ x\x00y a\x1cb \xa0"]
    words = ["the", "of", "THE", "run", "far", *"abcdefgh"]
    out = []
    for _ in range(400):
        parts = [rng.choice(phrases if rng.random() < 0.4 else words) for _ in range(rng.randint(0, 40))]
        out.append((rng.choice(["en", "de", None, "und"]), "".join(p + rng.choice("  \t \n,;") for p in parts)))
    return [*out, ("en", None), ("en", ""), (None, " \t\n.;"), ("fr", "same " * 3000), ("fr", "same " * 3000),
            ("en", "." * 50 + "long run" * 20), ("x", "once only")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, lang, 1, "x") for i, (lang, t) in enumerate(texts)], SCHEMA).repartition(4)


def plain_collocations(texts, least, top):
    counts: dict[str, Counter] = {}
    capitals = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in texts:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(capitals)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        phrases = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        ranked = []
        for phrase, a in phrases.items():
            held = any(100 * n >= 80 * a and len(other) > len(phrase) and phrase in
                       [other[i:i + len(phrase)] for i in range(len(other))] for other, n in phrases.items())
            if not held:
                score, k = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k)
                               for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        n = sum(times for phrase, times in found.items() if len(phrase) == 1)
        for rank, (score, a, phrase, first, rest) in enumerate(sorted(ranked)[:top]):
            yield lang, rank + 1, phrase.decode(), -a, first, rest, n, -score


@pytest.mark.parametrize("group_suffixes", [1 << 21, 400])
def test_collocations_match_a_plain_count(docs, texts, group_suffixes):
    """Also when groups are so small that most first words have to be split."""
    got = {tuple(r) for r in collocations.mine_collocations(docs, least=8, top=40,
                                                            group_suffixes=group_suffixes).collect()}
    want = set(plain_collocations(texts, 8, 40))
    assert len(want) > 60
    assert got == want


def test_no_texts_hold_no_collocations(docs):
    assert collocations.mine_collocations(docs.limit(0)).isEmpty()
    assert collocations.mine_collocations(docs.where("lang = 'x'")).isEmpty()


def test_token_counts_match_the_tokenizer(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    rng = random.Random(2)
    pool = [chr(c) for c in range(0x250)] + list("ΑΣςſ一二３½각🙂👩‍👩‍👧́​　") + \
        ["<|endoftext|>", "<|STARTOFTEXT|>", "'s", "'LL", " "] * 20
    odd = ["".join(rng.choices(pool, k=rng.randint(0, 50))) for _ in range(3000)]
    rows = [t for _, t in texts] + odd + ["ab" * 20_000, "in the " * 20_000]
    docs = spark.createDataFrame([(i, t, None, 1, "x") for i, t in enumerate(rows)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    found = tokenizers.Tokenizer.from_file(path).encode_batch([t or "" for t in rows], add_special_tokens=False)
    assert got == {i: (len((t or "").encode()), len(e.ids)) for i, (t, e) in enumerate(zip(rows, found))}
    assert token_counts.count_tokens(docs.limit(0), path).isEmpty()


def test_token_memory_keeps_to_its_room():
    from sensorspark.llm.words import Remembered

    seen = []
    lengths = Remembered(lambda text: seen.append(text) or len(text), size=2000)
    assert [lengths[w] for w in ("a", "bb", "a", "c" * 5000, "c" * 5000)] == [1, 2, 1, 5000, 5000]
    assert len(seen) == 4 and len(lengths) == 2
    for i in range(1000):
        assert lengths[str(i)] == len(str(i))
        assert len(lengths) < 2000 / 150
