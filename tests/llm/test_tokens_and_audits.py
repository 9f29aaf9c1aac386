"""Byte-level tokens, source divergence and filter interactions against plain-Python versions."""

import base64
import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
import tiktoken

from daybook.llm import byte_bpe, filter_audit, queries, source_divergence

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, ids string, row string, part string, n long"


def documents(spark, texts, langs=("en", "de", None), sources=("a", "b", "", None)):
    """Rows made up for these tests; the last columns clash with names that the operators use."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], "x", None, "y", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def reference_encoder():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


TEXTS = [None, "", " ", "plain words", "Don't  stop\n\n  now \t", "naïve café 東京 🦊🦊 é", "<|endoftext|> 12345", "İstanbul  x",
         "a" * 5000, "tail of words " * 90_000, "\n" * 3000 + "x", "plain words"]


def test_tokens_equal_the_reference_encoder_and_decode_to_the_text(spark, reference_encoder):
    tokens = byte_bpe.encode(documents(spark, TEXTS), RANKS)
    rows = byte_bpe.decode(tokens, RANKS).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        ids = reference_encoder.encode_ordinary(text)
        assert row["ids"] == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row["decoded"] == text.encode() and row["part"] == "y"
        if len(text) < 9999:
            assert row["starts"] == reference_encoder.decode_with_offsets(ids)[1]
    assert byte_bpe.encode(documents(spark, []), RANKS).count() == 0


def test_long_texts_are_split_where_pieces_end(reference_encoder, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 7)
    codec = byte_bpe.codec(RANKS)
    for text in filter(None, TEXTS[:8]):
        assert codec.encode(text) == b"".join(i.to_bytes(4, "little") for i in reference_encoder.encode_ordinary(text))


def test_ids_cut_inside_a_character(spark):
    ids = byte_bpe.codec(RANKS).encode("🦊")
    assert len(ids) > 4
    cut = spark.createDataFrame([(ids[:4],), (ids,), (None,)], "ids binary")
    read = byte_bpe.decode(cut, RANKS).selectExpr("make_valid_utf8(cast(decoded as string)) as text").collect()
    assert [r["text"] for r in read] == ["�", "🦊", ""]


def plain_divergence(rows, min_docs, top):
    spread, count, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        spread[lang].update(set(terms))
        count[lang, source].update(terms)
        count[lang, None].update(terms)
        groups.add((lang, source))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in spread[lang].items() if n >= min_docs]
        shares = {}
        for group in [g for g in count if g[0] == lang]:
            size = sum(count[group][t] for t in kept) + 2 * len(kept)
            shares[group[1]] = {t: 1 + 10 ** 9 * (count[group][t] + 2) // size for t in kept}
        mine, every = shares[source], shares[None]
        f = lambda p, q: (p - q) ** 2 // (p + q)
        pairs = [(s, sum(f(mine[t], shares[s][t]) for t in kept)) for s in shares if s not in (None, source)]
        terms = [(t, f(mine[t], every[t])) for t in kept if count[lang, source][t] and mine[t] > every[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            found = sorted(found, key=lambda x: (-x[1], x[0].encode()))
            out |= {(lang, source, part, item, value, k) for k, (item, value) in enumerate(found, 1)
                    if part == "pair" or k <= top}
    return out


def test_divergence_equals_plain_python(spark, odd, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", 50)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 400)
    given = spark.read.parquet(f"{odd}/documents.parquet")
    made = documents(spark, [*TEXTS[:8], "Émile émile a_b c-d", "1 2 3"] * 4)
    for docs, min_docs in ((given, 10), (made, 2), (made, 99), (documents(spark, []), 1)):
        rows = [tuple(r) for r in source_divergence.divergence(docs, min_docs, 10).collect()]
        assert len(rows) == len(set(rows))
        assert set(rows) == plain_divergence(docs.select("text", "lang", "source").collect(), min_docs, 10)


def test_shares_of_huge_counts_are_exact(spark):
    n, size = 7 * 10 ** 17 + 1, 9 * 10 ** 18 + 7
    row = spark.createDataFrame([(n, size)], "n long, size long")
    got = row.select(source_divergence.share(row["n"], row["size"]).alias("share")).first()[0]
    assert got == 1 + 10 ** 9 * (n + 2) // size


def plain_interactions(docs, labels):
    """By a walk through every order; ``docs`` are (doc_id, text, source), ``labels`` (doc_id, quality, toxic)."""
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    fails, out = [], {}
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), first[text] < doc_id)
        fails.append((source or "", doc_id, {x for x, failed in zip("ABCDE", tests) if failed}))
    shapley = Counter()
    for part in {f[0] for f in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in fails if f[0] == part]
            for step, x in enumerate(order, 1):
                gone = [f for f in left if x in f[2]]
                left = [f for f in left if x not in f[2]]
                failing = sum(f[0] == part and x in f[2] for f in fails)
                shapley[part, x] += len(gone)
                out[part, order, step] = [len(left), len(gone), failing - len(gone), sum(f[0] == part and f[2] == {x} for f in fails),
                                          sum(f[1] in good for f in gone), sum(f[1] in toxic for f in gone)]
    return {(*key, *values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def test_filter_interactions_equal_a_walk_through_every_order(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = spark.read.parquet(f"{odd}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    rows = [tuple(r) for r in queries.filter_interactions(spark, odd).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_interactions(docs, labels)


def test_text_failures_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "t"), (3, "t"), (3, "t"), (5, "t"), (None, "u"), (None, "u"), (3, "v"), (9, None), (8, "")],
                                 "doc_id long, text string").selectExpr("*", "'s' as source", "1 as digest")
    rows, failing = filter_audit.text_failures(docs)
    copies = failing["E"].join(rows, "row").select("doc_id").collect()
    assert sorted((r["doc_id"] for r in copies), key=str) == [5, 9, None]
    assert failing["A"].count() == 9
    nothing, none_fail = filter_audit.text_failures(docs.limit(0))
    assert filter_audit.interactions(nothing.withColumn("part", nothing["source"]), none_fail).count() == 0
    clean = rows.selectExpr("row", "source as part")
    zeros = filter_audit.interactions(clean, {x: none_fail[x] for x in "AB"}).collect()
    assert len(zeros) == 4 and all(r["kept"] == 9 and r["shapley"] == r["removed"] == 0 for r in zeros)
