"""Vectors, conversations and archive records, all made up for these tests."""

import base64
import gzip
import hashlib
import json
import os
import zlib

import numpy as np

from daybook.llm import chat, embedding_dedup, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1200, 16))
    vectors = np.concatenate((base, base[:300] + 0.15 * rng.normal(size=(300, 16)), base[:5]))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(9000, None, "x"), (9001, [0.0] * 16, "x"), (9002, [float("nan")] * 16, "x"), (9003, [], "x"), (9004, [1.0, None], "x"),
             (None, [2.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string")
    found = {r["vec_id"]: r for r in embedding_dedup.near_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (got <= want).all() and got.sum() >= 0.95 * want.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (9000, 9001, 9002, 9003, 9004, None))
    assert all(r["component_id"] is None or r["component_id"] <= i for i, r in found.items() if i is not None)
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


def test_a_forest_places_each_vector_once_a_tree_and_finds_near_ones(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(2000, 64))
    near = base + 0.45 * rng.normal(size=base.shape)
    unit = np.concatenate((base, near))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    forest = embedding_dedup.plant(unit, 5, 0.9)
    leaves = np.stack([tree.leaves(unit) for tree in forest], 1)
    assert len(forest) <= 12 and leaves.shape == (4000, len(forest)) and np.bincount(leaves[:, 0]).max() < 200
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_vectors(table, leaf=150).collect()}
    got = np.array([found[i] for i in range(len(unit))])
    assert want.sum() > 1000 and (got <= want).all() and got.sum() >= 0.97 * want.sum()


def test_escaping_is_reversible():
    for text in ("</s>", "[INST] a [/INST]", "<|user|>", r"<\|x", r"<\\/s>[\INST]", "a < b | c", "\\", ""):
        assert chat.unescape(chat.escape(text)) == text
        assert not any(x in chat.escape(text) for x in ("</s>", "<s>", "[INST]", "[/INST]", "<|"))


def test_windows_keep_turns_and_budget(spark):
    turns = [(1, 0, "system", "be kind </s>", "x")]
    turns += [(1, k, ("user", "assistant")[k % 2 == 0], f"turn {k} " * 20, "x") for k in range(1, 30)]
    turns += [(2, 0, None, None, "x"), (2, 0, "assistant", "long " * 900, "x"), (None, None, "user", "", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, window string")
    windows = chat.windows(table, TOKENIZER, budget=200).collect()
    own = sorted((w for w in windows if w["conv_id"] == 1), key=lambda w: w["window"])
    assert len(own) > 3 and all(w["tokens"] <= 200 for w in own)
    assert all(chat.turns_of(w["text"])[0] == ("system", "be kind </s>") for w in own)
    assert [t for w in own for t in chat.turns_of(w["text"])[w["repeated"]:]] == [(r, t) for _, _, r, t, _ in turns[:30]]
    learned = [chat.unescape(w["text"][s["start"]:s["end"]]) for w in own for s in w["loss"]]
    assert learned == [t for _, _, r, t, _ in turns[:30] if r == "assistant"]
    digests = {r["conv_id"]: r for r in chat.read_back(chat.windows(table, TOKENIZER)).collect()}
    assert digests[1]["loss_sha256"] == hashlib.sha256("".join(learned).encode()).hexdigest()
    assert digests[2]["n_turns"] == 2 and digests[None]["n_turns"] == 1
    assert chat.windows(table.limit(0), TOKENIZER).count() == 0


def test_archive_records(spark):
    page = ("<html><head><title>A &amp; B</title><script>no()</script></head><body><p>One<b> two</b></p>"
            "<a href='/x?a=1&amp;b=2'>three</a><!-- gone --></body></html>").encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Odd: a: b\r\n\r\n" + page
    record = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n"
              b"Content-Length: " + str(len(http)).encode() + b"\r\n\r\n" + http + b"\r\n\r\n")
    table = spark.createDataFrame([(1, bytearray(record), "x"), (2, None, "x"), (3, bytearray(b""), "x"), (4, bytearray(b"\xff\x00 broken"), "x")],
                                  "page_id long, record binary, content string")
    rows = warc.derivatives(table).collect()
    assert sorted((r["page_id"], r["warc_type"]) for r in rows) == [(i, k) for i in (1, 3, 4) for k in ("conversion", "metadata")]
    text, metadata = sorted((r for r in rows if r["page_id"] == 1), key=lambda r: r["warc_type"])
    assert text["content"] == "One two\nthree" and text["refers_to"] == metadata["refers_to"] == "<urn:uuid:1>"
    told = json.loads(metadata["content"])
    assert told["Title"] == "A & B" and told["Links"] == [{"path": "a@href", "url": "/x?a=1&b=2"}]
    assert ["X-Odd", "a: b"] in told["HTTP-Headers"]
    assert text["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()
    _, fields, block = warc.split_head(bytes(text["record"]))
    assert block == text["content"].encode() + b"\r\n\r\n" and dict(fields)["Content-Length"] == str(len(text["content"]))
    assert warc.derivatives(table.limit(0)).count() == 0


def plain(headers: str, body: bytes) -> str:
    """The text that a response with these headers and this body is converted to."""
    http = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    return next(row[6] for row in warc.derived(b"WARC/1.0\r\nWARC-Type: response\r\n\r\n" + http) if row[0] == "conversion")


def chunked(body: bytes, size: int) -> bytes:
    parts = [body[i:i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in [*parts, b""])


def test_archive_bodies_are_decoded():
    page = "<p>Grüße</p><p>two</p>".encode()
    html = "Content-Type: text/html; charset=utf-8"
    want = "Grüße\ntwo"
    assert plain(f"{html}\r\nContent-Encoding: gzip", gzip.compress(page)) == want
    assert plain(f"{html}\r\nContent-Encoding: gzip", gzip.compress(page[:9]) + gzip.compress(page[9:])) == want
    assert plain(f"{html}\r\nContent-Encoding: deflate", zlib.compress(page)) == want
    assert plain(f"{html}\r\nContent-Encoding: deflate", zlib.compress(page, wbits=-15)) == want
    assert plain(f"{html}\r\nTransfer-Encoding: chunked", chunked(page, 5)) == want
    assert plain(f"{html}\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked(gzip.compress(page), 7)) == want
    # Headers kept from the wire beside a body stored decoded.
    assert plain(f"{html}\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip", page) == want
    assert plain(f"{html}\r\nContent-Encoding: br", b"\x8b\x00\x80") == ""
    assert plain("Content-Type: text/plain", b"a < b\n<p>") == "a < b\n<p>"
    assert plain("Content-Type: image/png", b"\x89PNG") == ""


def test_archive_pages_with_odd_markup():
    html = "Content-Type: text/html"
    assert plain(html, b'<a title="a > b">x</a>') == "x"
    assert plain(html, b"<p don't>x<b title='>'>y</b><a href=") == "xy"
    assert plain(html, b"seen<script>never seen") == "seen"
    assert plain(html, b"<a " * 300_000) == ""
    assert plain(html, b"<table><tr><td>a</td><td>b</td></tr><tr><td>c") == "a b\nc"
    assert plain(html, b"<noscript><p>no</noscript>yes<template><div>no</div></template> &lt;b&gt;") == "yes <b>"
    assert plain(html, b"<title>one</title><svg><title>two</title></svg>3 < 4") == "3 < 4"
