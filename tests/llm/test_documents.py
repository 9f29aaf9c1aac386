"""The corpus operators on small tables made up for these tests."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from daybook.llm import jaccard, language_model, line_dedup, mixing, packing, quality, toxicity
from daybook.llm.words import Texts, mix, span_hashes, unmix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PROSE = " ".join(f"word{i % 97}a{i % 89}" for i in range(400))
SCHEMA = "doc_id long, text string, source string, kept string, score string"
ROWS = [
    (1, PROSE, "a", "x", None), (2, PROSE, "a", None, "y"), (3, PROSE.replace("word5a5 ", "other "), "b", None, None),
    (3, PROSE.replace("word5a5 ", "other "), "b", None, None), (None, "short one", None, None, None),
    (5, None, "b", None, None), (6, "", "c", None, None), (7, "Don't stop!! 12,5 éß École\n\nline " + "z" * 3000, "c", None, None),
    (8, "tail " * 20_000, "c", None, None), (9, " ".join(f"rare{i}" for i in range(300)), None, None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_and_hashes():
    texts = ["a  bc", "", None, "bc", " \t", "x\ny"]
    view = Texts(pa.array(["skipped", *texts])[1:])
    start, end, text = view.spans()
    found = [(int(t), bytes(view.data[a:b]).decode()) for a, b, t in zip(start, end, text)]
    assert found == [(i, w) for i, t in enumerate(texts) for w in WORD.findall(t or "")]
    hashes = span_hashes(view.data, start, end)
    assert hashes[1] == hashes[2] and len(set(hashes.tolist())) == 4
    values = np.arange(1000, dtype=np.uint64) * np.uint64(1 << 50)
    assert (unmix(mix(values)) == values).all()


def test_quality(spark, docs, nothing):
    rows = quality.judge(docs, quality.PLAIN_MODEL).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        words = WORD.findall(row["text"] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (row["n_words"], row["n_repeat_words"], row["word_chars"]) == (len(words), len(again), sum(map(len, words)))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))
        assert row["kept"] is (row["doc_id"] in (1, 2, 3, 9))
    assert quality.judge(nothing, quality.PLAIN_MODEL).count() == 0
    assert quality.learn_lines(nothing, spark.createDataFrame([], "doc_id long, quality int")) == quality.PLAIN_MODEL


def test_best_labels_equal_all_labellings():
    rng = np.random.default_rng(0)
    for _ in range(50):
        scores, stay = rng.normal(size=6).tolist(), float(rng.normal())
        value = lambda labels: sum(s for s, x in zip(scores, labels) if x) + stay * sum(a == b for a, b in zip(labels, labels[1:]))
        best = max(value([i >> k & 1 for k in range(6)]) for i in range(64))
        assert math.isclose(value(quality.best_labels(scores, stay)), best)


def test_line_weights_follow_the_likelihood_of_whole_texts():
    rng = np.random.default_rng(5)
    texts = [np.column_stack((np.ones(n), rng.random((n, 7)))) for n in (1, 2, 5, 3, 4)]
    labels = [1, 0, 1, 0, 1]

    def likelihood(weights: np.ndarray) -> float:
        """By a sum over all labellings, with the penalties of the fit."""
        emit, stay, total = weights[:-1], weights[-1], 0.0
        for rows, label in zip(texts, labels):
            scores, n = rows @ emit, len(rows)
            every = [[i >> k & 1 for k in range(n)] for i in range(1 << n)]
            value = [scores @ x + stay * sum(a == b for a, b in zip(x, x[1:])) for x in every]
            own = label * scores.sum() + stay * (n - 1)
            total += (own - np.log(np.exp(value).sum())) * 0.5 / labels.count(label) / n
        return total - 1e-2 * emit @ emit / 2 - 0.1 * stay ** 2 / 2

    model = quality.fit_lines(texts, labels, steps=6000, rate=0.05, ridge=1e-2)
    best = np.array([*model.emit, model.stay])
    around = [likelihood(best + step) for k in range(9) for step in (0.01 * np.eye(9)[k], -0.01 * np.eye(9)[k])]
    assert likelihood(best) > max(around)


def test_late_lines_change_the_weights(spark):
    body = "\n".join(f"line {k} of some ordinary text with words" for k in range(80))
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    model = lambda footer: quality.learn_lines(spark.createDataFrame(
        [(i, body if i % 2 else f"{body}\n{footer}") for i in range(20)], "doc_id long, text string"), labels)
    assert model("### $$$ | HOME | LOGIN ###").emit != model("another ordinary line with words").emit


def test_packing_gives_every_token_once(docs, nothing):
    rows = packing.pack(docs, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = Counter()
    for doc_id, text, *_ in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        want.update((doc_id, k, zlib.crc32(np.array(ids[k:k + 4096], "<u4").tobytes())) for k in range(0, len(ids), 4096))
    assert Counter((r["doc_id"], r["start"], zlib.crc32(r["ids"])) for r in rows) == want
    places = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == places.get(row["sequence_id"], 0)
        places[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(places.values()) <= 4096
    assert packing.pack(nothing, TOKENIZER).count() == 0


def test_packing_mixes_lengths_and_joins_last_sequences(spark):
    rows = [(i, "a " * (2499 if i < 40 else 1595)) for i in range(80)]
    by_length = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(4, "doc_id")
    assert packing.pack(by_length, TOKENIZER).select("sequence_id").distinct().count() == 40
    short = spark.createDataFrame([(i, "a " * 99) for i in range(82)], "doc_id long, text string")
    pieces = packing.pack(short, TOKENIZER, group_tokens=4000).collect()
    places = sorted((r["sequence_id"], r["offset"]) for r in pieces)
    assert len({s for s, _ in places}) == 3 and len(set(places)) == 82


def test_encoder_equals_tokenizer_for_every_latin_letter():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [w for c in map(chr, range(0x80, 0x250)) if c.isalpha() for w in (c, f"{c}stanbul", f"ab{c}b")]
    ids, offsets = packing.Encoder(TOKENIZER).encode(Texts(pa.array(texts)), packing.END_ID)
    wrong = [t for t, a, b in zip(texts, offsets, offsets[1:])
             if ids[a:b - 1].tolist() != tokenizer.encode(t, add_special_tokens=False).ids]
    assert not wrong


def test_encoder_gives_control_strings_their_ids_or_reads_them_as_text():
    # Texts made up to hold the tokenizer's control strings.
    texts = ["plain one", "a <|endoftext|> b", None, "", "<|startoftext|><|endoftext|>", "x<|ENDOFTEXT|>y 12", "last's 1"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for controls in (True, False):
        tokenizer.encode_special_tokens = not controls
        ids, offsets = packing.Encoder(TOKENIZER, controls).encode(Texts(pa.array(texts)), packing.END_ID)
        want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want
        assert len(want[1]) == (4 if controls else 9)


def test_best_two_fit_swaps_the_smallest_for_two():
    sequence, _ = packing.best_two_fit(np.array([6, 3, 2, 2, 7]), 10)
    assert sorted(Counter(sequence.tolist()).values()) == [2, 3]        # 7 + 3 and 6 + 2 + 2


def test_mixing_meets_targets(docs, nothing):
    rows = mixing.mix(docs).collect()
    size = lambda text: len(WORD.findall(text or ""))
    sources = Counter()
    for _, text, source, *_ in ROWS:
        sources[source] += size(text)
    assert {r["source"]: r["source_size"] for r in rows} == dict(sources)
    assert all(r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"] + 1e-6 for r in rows)
    for source in sources:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1
    key = lambda r: (r["doc_id"] or 0, r["size"], r["taken"])
    assert sorted(map(key, rows)) == sorted(map(key, mixing.mix(docs).collect()))
    assert mixing.mix(nothing).count() == 0


def test_similar_documents(docs, nothing):
    rows = jaccard.similar(docs).collect()
    found = Counter((r["doc_id"], r["n_links"], r["component_id"], r["kept"]) for r in rows)
    assert found == Counter([(1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (3, 3, 1, False),
                             *((i, 0, i, True) for i in (None, 5, 6, 7, 8, 9))])
    assert jaccard.similar(nothing).count() == 0


def test_overlaps_equal_set_intersections():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 9000, n).astype(np.uint64)) for n in (5000, 3000, 10, 0)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert jaccard.overlaps(sets, sets).tolist() == want


def test_line_dedup(spark, docs, nothing):
    line = "one two three four five six seven eight nine ten"
    rows = [(2, f"{line}\nkeep me\n{line} eleven"), (1, f"intro of the first text here\n{line}"), (3, line.replace("four", "4")),
            (4, line.upper() + "\nkeep me"), (5, line.replace("four", "4").replace("nine", "9")), (6, None), (None, line)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, dropped string")
    found = {r["doc_id"]: (r["text"], r["dropped"]) for r in line_dedup.dedup_lines(table).collect()}
    # The text of 5 is one edit from that of 3, although 3 goes too.
    assert found == {1: (rows[1][1], []), 2: ("keep me", [0, 2]), 3: ("", [0]), 4: ("", [0, 1]), 5: ("", [0]),
                     6: (None, []), None: ("", [0])}
    assert line_dedup.dedup_lines(docs).count() == len(ROWS)
    assert line_dedup.dedup_lines(nothing).count() == 0


def test_line_dedup_takes_short_lines_and_texts_without_spaces(spark):
    chinese = "春天来了花园里的花都开了我们一起去公园散步"
    rows = [(1, f"Read more\n\n{chinese}\nfive words in this line\nChapter 1"), (2, "read  more\n\nChapter 2\nfive words on this line"),
            (3, chinese), (4, chinese.replace("花园", "果园") + "\n第一章"), (5, "第二章\n" + chinese[:-1]), (6, "Chapter 2\n第一章")]
    found = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "\nChapter 2", 3: "", 4: "第一章", 5: "第二章", 6: ""}


def test_language_model_equals_plain_kneser_ney(docs, nothing):
    model = language_model.learn(docs.where("doc_id <> 9"))
    fold = lambda text: [*(w.encode().lower() for w in WORD.findall(text or "")), "end"]
    pairs = Counter()
    for doc_id, text, *_ in ROWS:
        if doc_id not in (9, None):
            pairs.update(zip(["begin", *fold(text)], fold(text)))
    counts, ways = Counter(), Counter(b for _, b in pairs)
    total, spread = Counter(), Counter()
    discount = lambda n, d: d[min(n, 3) - 1] if n else 0
    for (a, b), n in pairs.items():
        counts[b] += n
        total[a] += n
        spread[a] += discount(n, model.pair_discounts)
    rest = sum(discount(n, model.word_discounts) for n in ways.values()) / len(pairs)
    alone = lambda b: (ways[b] - discount(ways[b], model.word_discounts)) / len(pairs) + rest / (len(counts) + 1)
    assert math.isclose(sum(map(alone, counts)) + rest / (len(counts) + 1), 1)
    for row in language_model.score(docs, model).collect():
        words = fold(row["text"])
        want = sum(math.log10((pairs[a, b] - discount(pairs[a, b], model.pair_discounts) + spread[a] * alone(b)) / total[a]
                              if total[a] else alone(b)) for a, b in zip(["begin", *words], words))
        assert math.isclose(row["score"], want, rel_tol=1e-5)
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(counts[b] > 0 for b in words))
    assert language_model.learn(nothing).tokens == 0


def test_toxicity_on_unseen_texts(spark, docs, nothing):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 500, 60)).split() for _ in range(600)]
    for i, words in enumerate(texts):
        words[::9] = ["blarg" if i % 3 == 0 else "plain"] * len(words[::9])      # a made-up insult
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.learn(table, labels)
    wrong = [r for r in toxicity.score(table, model).where("doc_id >= 400").collect() if r["predicted"] != (r["doc_id"] % 3 == 0)]
    assert not wrong
    scores = toxicity.score(docs, model).collect()
    assert len(scores) == len(ROWS) and all(0 <= r["score"] <= 1 for r in scores)
    one_kind = toxicity.learn(table, labels.where("toxic = 0"))
    assert {r["score"] for r in toxicity.score(docs, one_kind).collect()} == {0.0}
    assert toxicity.score(nothing, model).count() == 0
