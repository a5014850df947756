"""The text operators against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers, trainers

from corpus_pipeline import drop_near_duplicates, drop_repeated_strings, keep_known_languages
from rowflow.llm import compression_quality, jaccard_join, language_id, mixing, packing, quality_rules, token_files
from rowflow.llm.jaccard_join import jaccard_components, link_groups
from rowflow.llm.substring_dedup import SuffixAutomaton, remove_earlier_passages
from rowflow.llm.suffix_array_dedup import common_prefixes, remove_repeated_strings, suffix_array
from rowflow.llm.tokens import WordTokenizer, tokenizer_file
from rowflow.session import fresh_dir

SCHEMA = "doc_id long, text string, source string, kept int"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: random ones, edited and exact copies, shared passages, repeats, and empty ones."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 180))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    for text in texts[:12]:
        edited = text.split()
        edited[rng.randrange(len(edited))] = "edited"
        texts += [" ".join(edited), text.upper(), f"{text} {passage}"]
    texts += [None, "", " \n\t", "one", "one", "la " * 300, "x" * 900, texts[3], passage, "a b 　 c\x85d"]
    found = [(i, t, f"s{i % 4}" if i % 9 else None, 1) for i, t in enumerate(texts)]
    return [*found, found[5], (None, texts[7], "s1", None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_near_duplicate_groups(spark, docs, rows):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    sets = {}
    for i, text, *_ in rows:
        w = words_of((text or "").translate(lower))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    del sets[None]
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    wanted = {(i, len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 10
    for block in (1024, 2):
        got = jaccard_components(docs, block=block).filter("doc_id is not null").collect()
        assert {tuple(r) for r in got} == wanted and len(got) == len(rows) - 2
    assert jaccard_components(docs.limit(0)).count() == 0


def test_only_sets_that_may_link_are_joined(spark):
    """Made-up texts of random numbers; the last one continues the first."""
    rng = random.Random(1)
    texts = [" ".join(str(rng.random()) for _ in range(400)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    marks, shingles = jaccard_join._linkable(docs, jaccard_join._documents(docs, 5), 5, jaccard_join.SIMILARITY)
    assert shingles == 396 + 397 and np.unpackbits(marks).sum() == 2


def test_link_groups_finds_links_of_unequal_sizes():
    sets = [np.arange(12), np.arange(16), np.arange(100, 103), np.arange(15)]
    assert len(set(link_groups(sets, np.array([12, 16, 3, 22])).tolist())) == 3
    assert len(set(link_groups(sets, np.array([12, 16, 3, 18])).tolist())) == 2


def test_earlier_passages_are_removed(docs, rows):
    first: dict = {}
    for i, text, *_ in rows:
        w = words_of(text)
        for k in range(len(w) - 49):
            key = tuple(w[k : k + 50])
            first[key] = min(first.get(key, 1 << 62), (1 << 62) if i is None else i)
    wanted = []
    for i, text, *_ in rows:
        w = words_of(text)
        gone = [any(first[tuple(w[k : k + 50])] < (1 << 62 if i is None else i) for k in range(max(0, j - 49), min(j, len(w) - 50) + 1)) for j in range(len(w))]
        wanted.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    got = remove_earlier_passages(docs).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert Counter(map(tuple, got)) == Counter(wanted) and sum(r["n_removed"] for r in got) > 500


def test_repeated_strings_are_removed(docs, rows):
    data = [(i, (text or "").encode()) for i, text, *_ in rows]
    places = Counter(d[k : k + 200] for _, d in data for k in range(len(d) - 199))
    wanted = []
    for i, d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - 199):
            if places[d[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        wanted.append((i, len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(d, gone) if not g)))
    got = remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == Counter(wanted)
    assert remove_repeated_strings(docs.limit(0)).count() == 0


def test_first_document_keeps_repeated_strings(docs, rows):
    last = (1 << 63) - 1
    data = [(last if i is None else i, (text or "").encode()) for i, text, *_ in rows]
    first: dict = {}
    for i, d in data:
        for k in range(len(d) - 199):
            first[d[k : k + 200]] = min(first.get(d[k : k + 200], last), i)
    wanted = []
    for i, d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - 199):
            if first[d[k : k + 200]] < i:
                gone[k : k + 200] = b"\1" * 200
        wanted.append((i, bytes(b for b, g in zip(d, gone) if not g)))
    got = remove_repeated_strings(docs, earlier_only=True).select(F.coalesce("doc_id", F.lit(last)), "kept").collect()
    assert Counter((i, bytes(kept)) for i, kept in got) == Counter(wanted) and any(len(d) > len(k) for (_, d), (_, k) in zip(data, wanted))
    texts = remove_repeated_strings(docs, earlier_only=True, as_text=True).select(F.coalesce("doc_id", F.lit(last)), "kept").collect()
    assert Counter(map(tuple, texts)) == Counter((i, kept.decode("utf-8", "ignore")) for i, kept in wanted)


def test_suffix_array_and_automaton():
    symbols = np.append(np.random.default_rng(2).integers(0, 2, 300), 9)
    order, rank = suffix_array(symbols)
    text = symbols.tolist()
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(symbols, order, rank)
    for at in range(1, len(text)):
        a, b = text[order[at - 1] :], text[order[at] :]
        assert a[: shared[at]] == b[: shared[at]] and a[shared[at] : shared[at] + 1] != b[shared[at] : shared[at] + 1]
    automaton = SuffixAutomaton()
    parts = [text[:90], text[60:140], text[200:230]]
    for part in parts:
        automaton.add(part)
    query = text[100:260]
    known = {tuple(p[a:b]) for p in parts for a in range(len(p)) for b in range(a + 1, len(p) + 1)}
    for end, length in enumerate(automaton.matches(query), 1):
        assert length == max(n for n in range(end + 1) if n == 0 or tuple(query[end - n : end]) in known)


def test_line_rules(docs, rows):
    good = "This is a sentence that reads well and goes on.\n" * 1
    prose = "\n".join(f"Line {i} tells number {i * 7} and then word{i} ends, as lines {i * 3} do." for i in range(12))
    menu = "\n".join(f"Home{i} | News{i} | About{i} | Shop{i} | Contact{i} | Jobs{i}" for i in range(12))
    extra = docs.sparkSession.createDataFrame([(1000, prose, "s", 1), (1001, menu, "s", 1), (1002, good, "s", 1)], SCHEMA)
    got = {r["doc_id"]: r for r in quality_rules.clean_lines(docs.unionByName(extra)).collect()}
    assert (got[1000]["kept"], got[1001]["kept"], got[1002]["kept"]) == (True, False, False)
    hindi = docs.sparkSession.createDataFrame([(1, "यह एक लंबा वाक्य है जो यहाँ समाप्त होता है।"), (2, "यह एक लंबा वाक्य है जो यहाँ समाप्त होता है")], "doc_id int, line string")
    assert [r[0] for r in hindi.orderBy("doc_id").select(quality_rules.line_passes(F.col("line"))).collect()] == [True, False]
    assert got[1000]["cleaned"] == prose and got[1001]["cleaned"] == "" and not got[1001]["base_failed"]
    for i, text, *_ in rows:
        w = words_of(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered)) or i is None
        assert r["n_dup_lines"] == len(lines) - len(set(lines)) or i is None
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or "")) or i is None
        assert r["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w)) or i is None


def test_mix_meets_targets(spark, docs):
    many = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("word "), (F.col("id") % 50).cast("int")).alias("text"),
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("s"), F.pmod("id", F.lit(3)))).alias("source"),
    )
    got = mixing.mix_sources(many)
    by = {r["source"]: r for r in got.groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()}
    sizes, weights = {k: r["source_size"] for k, r in by.items()}, {"s0": 3, "s1": 1, "s2": 2, None: 3}
    rate, targets = 0.0, {}
    for _ in range(10):  # give what exceeds a cap to the others by weight
        capped = {k for k in by if rate * weights[k] >= 2 * sizes[k]}
        rate = (1.5 * sum(sizes.values()) - sum(2 * sizes[k] for k in capped)) / sum(weights[k] for k in by if k not in capped)
        targets = {k: min(2 * sizes[k], rate * weights[k]) for k in by}
    for k, r in by.items():
        assert r["target"] == pytest.approx(targets[k]) and abs(r["taken"] - r["target"]) <= 50
    assert got.filter("taken > 2 * size").count() == 0
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, mixing.mix_sources(many.repartition(3)).collect()), key=str)
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(docs.limit(0)).count() == 0


def test_documents_are_drawn_by_their_odds(spark):
    lengths = [20, 100, 400, 1500]
    many = spark.range(24000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("a "), F.element_at(F.array(*map(F.lit, lengths)), (F.col("id") % 4 + 1).cast("int"))).alias("text"),
        F.lit("s").alias("source"),
    )
    drawn = mixing.mix_sources(many, share=0.4).groupBy("size").agg(F.avg("copies").alias("drawn")).collect()
    shares = {r["size"]: r["drawn"] for r in drawn}
    pulls = {n: n / (n + 300) for n in lengths}
    usual = sum(n * pulls[n] for n in lengths) / sum(lengths)
    for n in lengths:
        assert shares[n] == pytest.approx(0.4 * (1 + 0.6 * (pulls[n] - usual)), abs=0.03)
    assert shares[20] + 0.1 < shares[1500]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_those_of_whole_texts(rows, name):
    tokenizer = WordTokenizer(tokenizer_file(name), remembered=50)
    texts = [t or "" for _, t, *_ in rows] + ["don't 0 10 x0y\n0", "\r\n\r\n A", "  x　y\t", "<|endoftext|> is text"]
    for text, whole in zip(texts, Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == whole.ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_apart_from_the_marks_after_them(name):
    tokenizer = WordTokenizer(tokenizer_file(name), remembered=50)
    # Characters that join with their neighbours in some way, put together for this test.
    texts = ["a tree tree, tree. tree!", "it's, x_y.z 3.14,5", "\u0130. \u00b2.5 e\u0301. H\u0331! =\u0338.", None, "\u4e2d.a \u2026.b c\x1c.d", "\u00e9t\u00e9?! (so)"]
    wholes = Tokenizer.from_file(tokenizer_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode_all(texts)] == [w.ids for w in wholes]
    assert [word for word in tokenizer.known if "tree" in word] in (["tree"], [" tree"])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_looked_up_once_for_many_texts(name):
    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    tokenizer = WordTokenizer(tokenizer_file(name))
    tokenizer.known = Counted()
    text = "The tree, the tree \n\t and  the\u3000tree."
    whole = Tokenizer.from_file(tokenizer_file(name)).encode(text, add_special_tokens=False).ids
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode_all([text, None, "", *[text] * 500])] == [whole, [], [], *[whole] * 500]
    assert tokenizer.known.lookups < 20


def test_quoted_special_tokens_get_their_own_id(tmp_path):
    made = Tokenizer(models.BPE())
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    made.train_from_iterator(["some  text   of words"] * 9, trainers.BpeTrainer(special_tokens=["<|endoftext|>"], initial_alphabet=alphabet, show_progress=False))
    made.save(path := str(tmp_path / "made.json"))
    tokenizer = WordTokenizer(path)
    for text in ("text <|endoftext|> of", "some   <|endoftext|>  words<|endoftext|>", "some   text < |endoftext|>"):
        ids = np.frombuffer(tokenizer.encode(text), "<u4").tolist()
        assert ids == made.encode(text, add_special_tokens=False).ids and ids.count(0) == text.count("<|endoftext|>")


def test_packing_places_every_id_once(docs):
    got = packing.pack_documents(docs, length=64, keep_ids=True, group_size=100).toPandas()
    assert (got["length"] == got["ids"].map(len) // 4).all() and (got["ids_crc32"] == got["ids"].map(zlib.crc32)).all()
    whole = got.drop_duplicates(["doc_id", "start"]).groupby("doc_id").agg(n=("length", "sum"), all=("doc_tokens", "first"))
    assert (whole["n"] == whole["all"]).all()
    got = got.sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id")["length"].cumsum()
    assert (got["offset"] == ends - got["length"]).all() and ends.max() <= 64
    assert got["length"].sum() / (64 * got["sequence_id"].nunique()) > 0.95


def test_first_fit_decreasing():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins, _ = packing.first_fit_decreasing(lengths, 100)
    room: list[int] = []
    for item in np.argsort(-lengths, kind="stable"):
        fit = next((b for b, r in enumerate(room) if r >= lengths[item]), len(room))
        room += [100] * (fit == len(room))
        room[fit] -= lengths[item]
        assert bins[item] == fit


def test_token_files_round_trip(spark, docs):
    for bits in (1, 7, 16, 17, 32):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint32)
        assert (token_files.unpack_ids(token_files.pack_ids(ids, bits), bits, 1001) == ids).all()
    numbered = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    files = token_files.write_token_files(numbered, fresh_dir(spark, "token-files"))
    got = token_files.read_token_files(files).orderBy("doc_id").collect()
    tokenizer, start = WordTokenizer(tokenizer_file("word_bpe_49k.json")), 0
    for r, (doc_id, text) in zip(got, numbered.select("doc_id", "text").orderBy("doc_id").collect(), strict=True):
        ids = tokenizer.encode(text) + b"\2\0\0\0"
        assert tuple(r) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_classifiers_learn(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ber"]}
    made = [
        (i, " ".join("".join(rng.choices(syllables[lang], k=3)) + ("&&&" if i % 3 == 0 else "") for _ in range(60)), lang, int(i % 3 > 0))
        for i, lang in enumerate(["aa", "bb"] * 150)
    ]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, label int")
    odd = spark.createDataFrame([(None, None, None, None), (900, "", None, 1), (901, "12 %", "aa", None)], table.schema)
    train, test = table.filter("doc_id < 200").unionByName(odd), table.filter("doc_id >= 200")
    model = language_id.train_language_model(train)
    assert language_id.identify_language(test, model).filter("lang_pred != lang or score not between 0 and 1").count() == 0
    assert {r["lang_pred"] for r in language_id.identify_language(odd, model).collect()} == {"und"}
    (short,), (long,) = (model.scores(pa.array([" ".join(t for _, t, lang, _ in made if lang == "aa") * n])) for n in (1, 60))
    assert long == pytest.approx(short, abs=0.02)  # a text of millions of characters scores like its parts
    quality = compression_quality.train_compression_model(train, train)
    assert compression_quality.score_quality(test, quality).filter("predicted != label").count() <= 3
    assert compression_quality.score_quality(odd, quality).filter("score between 0 and 1").count() == 3
    for wanted in (0, 1):  # long texts are told apart as clearly as short ones
        texts = [text for _, text, _, label in made if label == wanted]
        short, long = quality.differences(pa.array([" ".join(texts[:8]), " ".join(texts)]))
        assert 0.5 < long / short < 2
    assert compression_quality.train_compression_model(train, train.filter("label = 1")) is None
    assert language_id.identify_language(test, language_id.train_language_model(train.limit(0))).filter("lang_pred = 'und'").count() == 100


def test_language_filter_follows_the_number_of_languages(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ber"], None: ["жщ", "фы", "эю", "цъ"]}
    made = [
        (i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60)), lang, "s", 1)
        for i, lang in enumerate(["aa", "bb"] * 60 + [None] * 10)
    ]
    docs = spark.createDataFrame([*made, (900, "12 %", None, "s", 4), (901, None, None, "s", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()} == set(range(120))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in keep_known_languages(spark, unlabelled, "").collect()} == set(range(130))


def test_cleaning_stages_keep_one_copy(spark):
    passage = " ".join(f"é{i * i}" for i in range(60))
    rows = [(1, passage + "? first"), (2, "Second: " + passage + "! end"), (3, passage), (4, None), (None, "no id"), (5, "")]
    table = spark.createDataFrame([(i, t, "x", "y", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r["doc_id"]: (r["text"], r["n_chars"]) for r in drop_repeated_strings(spark, table, "").collect()}
    assert kept == {1: (rows[0][1], len(rows[0][1])), 2: ("Second: ! end", 13), None: ("no id", 5)}

    near = drop_near_duplicates(spark, table.union(table), "").filter("text != ''")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in near.collect()) == [(0, "no id"), (1, rows[0][1])]
