"""Language distances, text counts and the whole corpus pipeline against plain Python, on texts made up for the tests."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from wattline.llm import language, packing, quality

ODD = [None, "", " \n\t ", "a", "12 34 !", "one two\none two\n\n \none two", "x " * 3000, "İΣ 漢字🙂 #*$\x1c|<>", "tie tie\rtie\x0btie"]
PROSE = "the cat sat on a warm mat and looked at the old dog near that house while it was raining in our street".split()


def _texts(n):
    rng = random.Random(9)
    return [" ".join(rng.choices(PROSE, k=rng.randrange(1, 80))).replace(" a ", "\n") for _ in range(n)]


def _grams(text):
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    if not letters.split():
        return Counter()
    padded = f" {' '.join(letters.split())} "
    return Counter(g for size in (1, 2, 3) for g in (padded[i : i + size] for i in range(len(padded) - size + 1)) if g != " ")


def _ranked(counts, size):
    # Equal counts go by the characters' numbers, a blank being 1, and shorter ones first.
    number = lambda g: sum((1 if c == " " else ord(c)) << 21 * i for i, c in enumerate(reversed(g)))
    return [number(g) for g in sorted(counts, key=lambda g: (-counts[g], number(g)))][:size]


@pytest.mark.parametrize("size", [5, 300])
def test_distances_are_sums_of_rank_differences(size):
    texts = [t or "" for t in ODD] + _texts(40)
    profiles = {"first": _ranked(_grams(" ".join(texts[9:20])), size), "other": _ranked(_grams("le chat est sur une table dans la maison"), size)}
    profiles["twin"] = profiles["first"]
    matcher = language.ProfileMatcher({k: np.array(v) for k, v in profiles.items()}, size)
    for text in texts:
        own, want = _ranked(_grams(text), size), {}
        for name, profile in profiles.items():
            away = sum(abs(profile.index(g) - i) if g in profile else size for i, g in enumerate(own))
            want[name] = 1 - away / (size * len(own)) if own else None
        assert matcher.scores(text) == ([pytest.approx(want[name]) for name in sorted(want)] if own else [])
        # Of equally near profiles, the first by name is taken.
        assert matcher.match(text) == ((max(sorted(want), key=want.get), pytest.approx(max(want.values()))) if own else ("und", 0.0))


def _counts(text):
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words, repeated = split(text), set()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    for i, w in enumerate(windows):
        if often[w] > 1:
            repeated.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if split(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_plain_python(spark):
    texts = ODD + _texts(60) + [" ".join(PROSE[:12] + ["and"] + PROSE[:9])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.text_counts(table).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.doc_id] or "")


def test_pipeline_keeps_clean_texts_once(spark, tmp_path):
    rng = random.Random(10)
    common = quality.COMMON_WORDS["en"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else rng.choice(["".join(x) for x in itertools.product("hkl", "aeo", "nrt", "sd")])
    prose = lambda n: " ".join(word() for _ in range(n)) + "."
    shared = prose(70)
    texts = {i: f"{prose(90)}\n{prose(90)}" for i in range(40)}
    texts |= {50: texts[3], 51: texts[4] + " again", 52: None, 53: "too short", 54: "spam " * 200}
    texts |= {60: f"{prose(90)}\n{shared}\n{prose(90)}", 61: f"{prose(90)}\n{shared}\n{prose(90)}"}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts.items()], schema)
    table.write.parquet(f"{tmp_path}/some/documents.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")

    docs = spark.read.parquet(f"{tmp_path}/some/documents.parquet")
    cleaned = {r.doc_id: r for r in corpus_pipeline.shared_passages(spark, docs, str(tmp_path)).collect()}
    assert shared in cleaned[60].text and shared not in cleaned[61].text
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in cleaned.values())

    done = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert {r.doc_id for r in done} == {*range(40), 60, 61} | ({r.doc_id for r in done} & {50, 51})
    assert not {52, 53, 54} & {r.doc_id for r in done}
    assert all(0 < r.length <= packing.CAPACITY for r in done)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
