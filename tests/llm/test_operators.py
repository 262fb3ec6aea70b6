"""Each corpus operator against a brute-force version or an exact round trip, on small tables with odd rows."""

import gzip
import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.llm import (byte_tokens, language, language_model, line_chunks, minhash, packing, quality, subwords, tables,
                          transcripts, vectors, warc)
from wattline.plans.storage import run_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, WORD_LEVEL = (os.path.join(TOKENIZERS, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
SCHEMA = "doc_id long, text string, lang string, row string, ids long, `length` long, score string"
WORDS = {"en": "the cat sat on a warm mat and looked at the old dog near that house", "fr": "le chat est sur une table dans la maison et il regarde les oiseaux du jardin"}


def _sentence(lang, seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: ordinary, null, empty, blank, repeated, very long, and with odd characters."""
    found = {i: (_sentence("en" if i % 2 else "fr", i) + ".", "en" if i % 2 else "fr") for i in range(40)}
    found |= {50: (None, "en"), 51: ("", None), 52: (" \n\t ", "fr"), 53: found[3], 54: ("x" * 20_000, None),
              55: ("the cat " * 9000, "en"), 56: ("İΣ\x1c 漢字🙂  <|endoftext|>\n\n\n é", None), 57: ("12 34 !", "en")}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, lang, "r", 7, 8, "s") for i, (t, lang) in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_subwords_equal_the_tokenizer(docs, none, texts):
    model = Tokenizer.from_file(WORD_LEVEL)
    got = {r.row.doc_id: r for r in subwords.encode_and_decode(docs, WORD_LEVEL).collect()}
    for i, (text, _) in texts.items():
        want = model.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == want and got[i].decoded == model.decode(want, skip_special_tokens=False)
    assert subwords.encode_and_decode(none, WORD_LEVEL).count() == 0


def test_byte_tokens_equal_the_tokenizer():
    model, ours, rng = Tokenizer.from_file(BYTE_LEVEL), byte_tokens.encoder(BYTE_LEVEL), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("aéK's 1½\x1c\x85\xa0   漢\n\n\t.!", k=15))
        assert np.frombuffer(ours.encode(text), np.uint32).tolist() == model.encode(text, add_special_tokens=False).ids


def test_packing_holds_every_token_once(docs, none, texts):
    model = Tokenizer.from_file(BYTE_LEVEL)
    rows = packing.pack_documents(docs, TOKENIZERS).collect()
    for i, (text, _) in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, np.uint32) for r in pieces]).tolist()
        assert ids == model.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == packing.CAPACITY for r in pieces[1:])
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces[:-1]]]).tolist()
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= packing.CAPACITY
    assert packing.pack_documents(none, TOKENIZERS).count() == 0


def _fewest(items, room):
    """Fewest sequences for a few items, by trying all ways."""
    best = len(items)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + items[i] <= room:
                place(i + 1, [*bins[:k], bins[k] + items[i], *bins[k + 1 :]])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best


def test_dominating_sets_belong_to_a_best_packing():
    rng = random.Random(2)
    for _ in range(150):
        items = [rng.randint(1, 12) for _ in range(rng.randint(1, 8))]
        counts = np.bincount(items, minlength=13)
        fixed = packing.fix_dominating_sets(counts, 12)
        rest = [n for n, k in enumerate(counts) for _ in range(k)]
        assert sum(times for times, _ in fixed) + _fewest(rest, 12) == _fewest(items, 12)


def test_language_of_held_out_texts(docs, none, texts):
    profiles = language.learn_profiles(docs.where("doc_id < 20"))
    got = {r.row.doc_id: r for r in language.identify_language(docs, profiles).collect()}
    assert all(got[i].lang_pred == texts[i][1] for i in range(20, 40))
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (50, 51, 52, 57))
    assert language.keep_identified(none).count() == 0
    assert language.keep_identified(docs).columns == docs.columns


def test_texts_in_other_languages_of_the_same_script_go(spark):
    foreign = {
        1000: "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan heille on annettu järki ja omatunto",
        1001: "wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw są oni obdarzeni rozumem i sumieniem",
        1002: "xqzv kwpj vvqk zzxw jqpk wkzx qvjx pzkw xjqv kkzp wqxj zvpk jxqw",
    }
    clean = {i: (_sentence(lang, i, 4 + i % 90), lang) for i in range(400) for lang in [("en", "fr")[i % 2]]}
    rows = [(i, *x) for i, x in clean.items()] + [(i, x, None) for i, x in foreign.items()]
    kept = language.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in kept.collect()} == set(clean)


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    points = [(centres[i % 12] + rng.normal(size=16) * 0.15).astype(np.float32).tolist() for i in range(300)]
    points += [points[0], points[0], [0.0] * 16, None, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<float>")
    x = np.array([p if p and len(p) == 16 and None not in p and any(p) and p[0] == p[0] else [0] * 16 for p in points], float)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    links = x @ x.T >= 0.9
    np.fill_diagonal(links, False)
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.array([min([root[i], *root[links[i]]]) for i in range(len(x))])
    got = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links.sum(1)).all() and found.sum() >= 0.98 * links.sum()
    assert np.mean([got[i].component_id == root[i] for i in range(len(x))]) > 0.98
    assert all(got[i].n_links == 0 and got[i].kept for i in range(302, 307))
    # A second length has an index of its own; a third has only copies of one vector. Other columns may have any name.
    more = {400 + i: p[:8] for i, p in enumerate(points[:40])} | {500: [1.0, 2.0]}
    both = spark.createDataFrame([(i, p, "x", 1) for i, p in (dict(enumerate(points)) | more).items()], "vec_id long, embedding array<float>, id string, links int")
    again = {r.vec_id: r for r in vectors.near_vectors(both).collect()}
    assert all(again[i] == got[i] for i in range(306))
    y = np.array([more[i] for i in range(400, 440)], float)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    want = (y @ y.T >= 0.9).sum(1) - 1
    assert want.sum() > 0 and sum(again[400 + i].n_links for i in range(40)) >= 0.95 * want.sum()
    assert again[500].component_id == 306 and again[500].n_links == again[306].n_links == 1
    assert vectors.near_vectors(table.where("vec_id < 0")).count() == 0


def test_archives_give_pages_back_for_any_range(spark):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, None), (3, "http://b", "<p>é</p>"), (4, "http://c", "x" * 70_000), (5, "u", ""), (6, "u", os.urandom(3000).hex())]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = run_dir(spark, "test_archives")
    archives = warc.write_archives(table, folder)
    for size in (50, 1000, warc.RANGE_BYTES):
        got = {r.record_id.rpartition(":")[2]: r for r in warc.read_archives(archives, size).collect()}
        assert len(got) == 6 == warc.read_archives(archives, size).count()
        for i, _, html in pages:
            body, r = (html or "").encode(), got[str(i)]
            assert (r.payload_bytes, r.payload_digest) == (len(body), warc.payload_digest(body))
            assert (r.record_type == "revisit") == (i in (3, 5)) and (i in (3, 5) or bytes(r.payload) == body)
        assert got["3"].refers_to == "urn:page:1" and got["5"].refers_to == "urn:page:2"
    # Records in different ranges are read by different tasks, however small the table of ranges is.
    assert warc.read_archives(archives, 50).select(F.spark_partition_id()).distinct().count() > 1
    path = archives.first().path.removeprefix("file:")
    with gzip.open(path) as f:
        assert f.read(8) == b"WARC/1.1"
    assert warc.read_archives(warc.write_archives(table.limit(0), folder)).count() == 0
    # A page id may occur with two payloads, and rows may repeat; each row is a record.
    rows = [(1, "u", "a"), (2, "u", "a"), (2, "u", "b"), (3, "u", "b"), (3, "u", "b")]
    found = warc.read_archives(warc.write_archives(spark.createDataFrame(rows, table.schema), folder)).collect()
    assert sorted((r.record_id[-1], (r.refers_to or "-")[-1], bytes(r.payload or b"")) for r in found) == [
        ("1", "-", b"a"), ("2", "-", b"b"), ("2", "1", b""), ("3", "2", b""), ("3", "2", b"")]


def test_shared_chunks_leave_only_their_first_copy(spark):
    passage = "\n".join(f"shared line {i} of a passage" for i in range(12))
    texts = {i: f"own beginning {i}\n{passage}\nown end {i}" for i in range(5)} | {7: None, 8: "", 9: "one line", 10: "same\nsame"}
    table = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, rest string")
    got = {r.row.doc_id: r for r in line_chunks.remove_shared_chunks(table).collect()}
    seen = set()
    for i in sorted(texts):
        gone = set()
        for _, start, end, body in line_chunks.shared_units(texts[i] or ""):
            gone |= set(range(start, end)) if body in seen else set()
            seen.add(body)
        assert got[i].removed_lines == len(gone) and got[i].row.rest == "x"
        assert (got[i].row.text == texts[i]) == (not gone)
    assert got[0].removed_lines == 0 and all(got[i].row.text == f"own beginning {i}\nown end {i}" for i in range(1, 5))
    # With hashes of two bits nearly all chunks collide, and only equal ones may go.
    weak = line_chunks.remove_shared_chunks(table, hash_bits=2).collect()
    assert all(set((texts[r.row.doc_id] or "").split("\n")) >= set((r.row.text or "").split("\n")) for r in weak)
    assert line_chunks.remove_shared_chunks(table.limit(0)).count() == 0


def test_short_shared_passages_go_whole_in_any_surroundings(spark):
    texts, left = {}, {}
    for n in range(1, 5):
        passage = [_sentence("en", 100 * n + i, 60 // n + 1) for i in range(n)]
        for copy in range(12):
            own = [f"line {i} of copy {copy} about {n}" for i in range(6)]
            at, key = copy % 7, 100 * n + copy
            texts[key] = "\n".join(own[:at] + passage + own[at:])
            left[key] = "\n".join(own) if copy else texts[key]
    # Copies inside one text: the third and fourth line repeat the first two, three equal lines hold no second pair.
    texts |= {900: "one two\nthree\none two\nthree", 901: "again\nagain\nagain", 902: "short line", 903: "short line"}
    left |= {900: "one two\nthree", 901: texts[901], 902: "short line", 903: "short line"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.row.doc_id: r.row.text for r in line_chunks.remove_shared_chunks(table).collect()} == left


@pytest.mark.parametrize("block", [minhash._BLOCK, 2500])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "_BLOCK", block)
    rng = random.Random(4)
    texts = {}
    for family in range(6):
        words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        for copy in range(12):
            changed = list(words)
            for at in rng.sample(range(200), rng.choice([0, 1, 2, 4, 4, 12])):
                changed[at] = f"x{rng.randrange(10**6)}"
            texts[len(texts)] = " ".join(changed)
    texts |= {100: None, 101: "", 102: "two words", 103: "two words", 104: "a b c d e " * 300, 105: "a b c d e " * 280, 106: "a b c d e " * 30_000, 107: "a b c d e " * 29_000}

    def bag(text):
        words = (text or "").split()
        size = min(5, len(words))
        return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else Counter()

    bags, root = {i: bag(t) for i, t in texts.items()}, {i: i for i in texts}
    pairs = [(a, b) for a in texts for b in texts if a < b and bags[a] and 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()]
    for _ in texts:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, band long")
    assert {r.doc_id: r.group_id for r in minhash.duplicate_groups(table).collect()} == root
    kept = minhash.keep_one_of_each(table)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values())) and kept.columns == table.columns
    assert minhash.duplicate_groups(table.limit(0)).count() == 0


def test_a_text_stays_when_another_of_its_key_is_a_duplicate(spark):
    a, b = _sentence("en", 1), _sentence("fr", 2)
    table = spark.createDataFrame([(1, a), (2, a), (2, b)], "doc_id long, text string")
    assert sorted(map(tuple, minhash.keep_one_of_each(table).collect())) == [(1, a), (2, b)]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    keys = minhash.mix(np.arange(1, 200, dtype=np.uint64))
    a, b = rng.integers(0, 9, (2, len(keys)))
    bags = [(keys[w > 0], w[w > 0]) for w in (a, b)]
    agree = np.mean(minhash.bag_minhash(*bags[0], 4000) == minhash.bag_minhash(*bags[1], 4000))
    assert agree == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_quality_rules(docs, none, texts):
    got = {r.row.doc_id: r for r in quality.judge_rows(docs).collect()}
    assert len(got) == len(texts)
    assert all(got[i].kept for i in range(40))
    assert all(got[i].base_failed and not got[i].kept for i in (50, 51, 52, 54, 55, 56, 57))
    assert got[55].n_repeat_words == got[55].n_words == 18_000
    assert quality.keep_good(none).count() == 0 and quality.keep_good(docs).columns == docs.columns


def test_lists_without_common_words_go_and_clean_texts_stay(spark):
    # Made-up prose in which a fifth of the words are common ones, and lists of its other words between bars.
    def words(seed, n, share):
        rng = random.Random(seed)
        return [rng.choice(quality.COMMON_WORDS["en"]) if rng.random() < share else "".join(rng.choices("aeionrst", k=6)) for _ in range(n)]

    clean = {i: " ".join(words(i, 50 + 5 * i, 0.2)) + "." for i in range(100)}
    lists = {i: " | ".join(words(i, 30 + 5 * (i - 100), 0)) for i in range(100, 130)}
    table = spark.createDataFrame([(i, t, "en") for i, t in (clean | lists).items()], "doc_id long, text string, lang string")
    # The bars alone must not decide.
    got = quality.judge_rows(table, max_class_distance=1.0).where("kept").select("row.doc_id").collect()
    assert {r.doc_id for r in got} == set(clean)


def test_model_beats_independent_words_and_sums_to_one(docs, none, texts):
    got = {r.row.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id < 30"), BYTE_LEVEL).collect()}
    words = {i: (t or "").encode().lower().split() for i, (t, _) in texts.items()}
    counts = Counter(w for i in range(30) for w in words[i])
    total, kinds = counts.total() + 30, len(counts) + 1
    for i, r in got.items():
        seen = [counts[w] for w in words[i]] + [30]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(seen), sum(c > 0 for c in seen), total)
        assert r.base_score == pytest.approx(sum(np.log10((c + 0.5) / (total + 0.5 * (kinds + 1))) for c in seen))
    assert sum(got[i].score for i in range(30, 40)) > sum(got[i].base_score for i in range(30, 40))
    assert language_model.score_texts(none, none, BYTE_LEVEL).count() == 0

    ids = language_model.IDS
    pairs = np.random.default_rng(6).integers(0, 3, (ids, ids)).astype(float)
    table = language_model.smooth_counts(pairs, np.array([5]), np.ones((1, ids)), language_model.words_of(BYTE_LEVEL).begins)
    model = language_model.LanguageModel(language_model.Attention.fresh(), table)
    window = np.random.default_rng(7).integers(0, ids - 2, (1, 2 * language_model.BLOCK))
    every = [np.exp(model._log_next(window, np.full((1, language_model.BLOCK), i))) for i in range(ids)]
    every, begin = np.array(every).transpose(1, 0, 2, 3)
    assert every.sum(0) == pytest.approx(1, abs=1e-3)
    assert every[language_model.words_of(BYTE_LEVEL).begins].sum(0) == pytest.approx(begin[0], abs=1e-3)


def test_counts_are_handed_on_before_they_fill_the_memory(docs, monkeypatch):
    def counts():
        parts = language_model.gather_counts(docs.coalesce(1), BYTE_LEVEL)
        return parts.count(), {tuple(r) for r in parts.groupBy("word", "triple").agg(F.sum("n")).collect()}

    rows, whole = counts()
    monkeypatch.setattr(language_model, "IDS_AT_ONCE", 50)
    monkeypatch.setattr(language_model, "WORDS_AT_ONCE", 20)
    more_rows, parted = counts()
    assert more_rows > rows and parted == whole


def test_stored_tables_are_well_compressed(spark):
    files = tables.stored(spark.range(10), "compressed").inputFiles()
    kinds = {pq.ParquetFile(f.removeprefix("file://")).metadata.row_group(0).column(0).compression for f in files}
    assert kinds == {"ZSTD"}


def test_next_words_have_probabilities_of_at_most_one_together():
    reader, rng = language_model.words_of(BYTE_LEVEL), np.random.default_rng(8)
    # Counts in which nearly all words are letters of which many begin longer words.
    ids = np.concatenate([reader.read(" ".join(rng.choice(list("abcdef"), rng.integers(1, 4))))[1] for _ in range(3000)])
    pairs = np.bincount(ids[:-1] * language_model.IDS + ids[1:], minlength=language_model.IDS**2).reshape(language_model.IDS, -1)
    table = language_model.smooth_counts(pairs, np.array([5]), np.ones((1, language_model.IDS)), reader.begins)
    model = language_model.LanguageModel(language_model.Attention.fresh(), table)
    words = ["".join(w) for n in (1, 2, 3) for w in itertools.product("abcdef", repeat=n)]
    total = 0
    for word in ["", *words]:
        _, encoded, starts = reader.read(f"b a {word}")
        ends = np.arange(len(starts)) == len(starts) - 1
        head, rest = model.log_words([encoded], starts, ends)
        total += np.exp(head[2] + rest[2])
    assert 0.8 < total <= 1 + 1e-3


def test_scores_are_the_same_however_word_counts_reach_them(docs, monkeypatch):
    def scores():
        return {r.row.doc_id: (r.n_known, r.base_score, r.score) for r in language_model.score_texts(docs, docs.where("doc_id < 30").coalesce(1), BYTE_LEVEL).collect()}

    sent = scores()
    monkeypatch.setattr(language_model, "FREQUENT", 30)
    joined = scores()
    assert all(joined[i] == pytest.approx(sent[i], rel=1e-6) for i in sent)


def test_attention_trains_on_every_id_with_what_stands_before_it():
    block, before = language_model.BLOCK, language_model.BEFORE
    for n in (2, block, block + 1, block + 2, 5 * block + 3):
        ids = np.arange(n)
        seen = {}
        for window in language_model.training_windows(ids):
            for at in range(block + 1, 2 * block + 1):
                if window[at] != before:
                    assert window[at] not in seen
                    seen[window[at]] = [x for x in window[:at] if x != before]
        assert sorted(seen) == list(range(1, n))
        assert all(context == list(range(max(0, (i - 1) // block * block - block), i)) for i, context in seen.items())
    # All texts' windows reach the training, also those left over from full batches.
    texts = [_sentence("en", i, 40 * i) for i in range(60)]
    batches = [pa.RecordBatch.from_pydict({"text": texts[i : i + 7]}) for i in range(0, 60, 7)]
    found = np.concatenate(list(language_model._window_batches(iter(batches), BYTE_LEVEL)))
    read = language_model.words_of(BYTE_LEVEL).read
    assert (found[:, block + 1 :] != before).sum() == sum(len(read(t)[1]) - 1 for t in texts)


def test_each_different_word_is_looked_up_once():
    reader = language_model.Words(BYTE_LEVEL)
    looked_up, known = [], reader.ids

    class Watched(dict):
        def __missing__(self, word):
            looked_up.append(word)
            return known[word]

    reader.ids = Watched()
    # Made-up texts with other white space than blanks, also at their ends.
    texts = ["", "  ", " The cat\tsaw the CAT ", "\n\n\u00c4hre \u00e4hre\u00a0x\x0b", "the end"]
    found = reader.read_all(pa.array(texts))
    words = [t.encode().lower().split() for t in texts]
    assert sorted(w for w in looked_up if w) == sorted({w for ws in words for w in ws})
    bounds = found.word_bounds()
    assert [[found.words[c] for c in found.codes[a : b - 1]] for a, b in zip(bounds, bounds[1:])] == words
    for ids, ws in zip(found.texts(), words, strict=True):
        assert ids.tobytes() == np.concatenate([[language_model.END], *(np.frombuffer(known[w], np.uint16) for w in ws), [language_model.END]]).astype(np.int32).tobytes()


def test_attention_learns_by_its_gradient_and_scores_as_it_was_trained():
    rng, block = np.random.default_rng(9), language_model.BLOCK
    # Made-up ids of three texts.
    windows = np.concatenate([language_model.training_windows(rng.integers(0, 50, n)) for n in (70, 5, 40)])
    before, following = windows[:, :-1], windows[:, block + 1 :]
    classes = np.where(following == language_model.BEFORE, -1, following % language_model.CLASSES)
    prior = np.log(rng.dirichlet(np.ones(language_model.CLASSES), following.shape)).astype(np.float32)
    model = language_model.Attention.fresh()

    def loss(flat):
        logits = prior.astype(float) + model.filled(flat).attend(before)[0] @ model.filled(flat).output
        logs = logits - np.log(np.exp(logits).sum(2, keepdims=True))
        return -np.take_along_axis(logs, classes[..., None], 2)[..., 0][classes >= 0].mean()

    at, gradient = model.flat(), model.gradient(before, classes, prior).flat()
    parts = np.split(np.arange(len(at)), np.cumsum([x.size for x in vars(model).values()])[:-1])
    for part in parts:
        step = np.zeros_like(at)
        step[part] = gradient[part] / np.linalg.norm(gradient[part]) * 0.05
        assert (loss(at + step) - loss(at - step)) / 0.1 == pytest.approx(np.linalg.norm(gradient[part]), rel=0.02)

    pairs = rng.integers(0, 3, (language_model.IDS,) * 2).astype(float)
    table = language_model.smooth_counts(pairs, np.array([5]), np.ones((1, language_model.IDS)), language_model.words_of(BYTE_LEVEL).begins)
    found, _ = language_model.LanguageModel(model, table)._log_next(before, following)
    contexts = table.contexts(before[:, block - 1 : -1], before[:, block:])
    shift = model.attend(before)[0] @ model.output
    total = np.log(np.exp(shift + table.prior[contexts]).sum(2))
    expected = np.take_along_axis(shift, table.classes[following][..., None], 2)[..., 0] - total + table.logs[contexts, following]
    assert found[classes >= 0] == pytest.approx(expected[classes >= 0], abs=1e-4)


def test_transcripts_recover_roles(spark):
    # Made-up chats; every fourth speaker marker is missing.
    def chat(seed):
        rng, lines, turns = random.Random(seed), [], []
        for i in range(8):
            role = ("user", "assistant")[i % 2]
            marker = "" if rng.random() < 0.25 else {"user": "Human: ", "assistant": "AI: "}[role]
            said = _sentence("en", seed * 10 + i, 8) + ("?" if role == "user" else ".\nAnd more.")
            lines += [marker + said, ""]
            turns.append({"role": role, "lines": said.count("\n") + 2})
        return "\n".join(lines), turns

    chats = {i: chat(i) for i in range(60)}
    table = spark.createDataFrame([(i, t, turns) for i, (t, turns) in chats.items()], "conv_id long, text string, turns array<struct<role: string, lines: int>>")
    model = transcripts.learn_speakers(table.where("conv_id < 40"))
    odd = spark.createDataFrame([(100, None, None), (101, "", None), (102, " \n ", None), (103, "User: <|im_end|>", None)], table.schema)
    got = {r.row.conv_id: r for r in transcripts.format_transcripts(table.union(odd), model).collect()}
    right = [[t.role for t in got[i].turns] == [t["role"] for t in chats[i][1]] for i in range(40, 60)]
    assert np.mean(right) >= 0.9
    assert all(got[i].turns == [] and got[i].rendered == "" for i in (100, 101, 102))
    assert got[103].rendered == "<|im_start|>user\n< |im_end|><|im_end|>\n"
    assert transcripts.learn_speakers(table.limit(0)).states("a") == [0]
