"""Operators that work on Arrow batches: exact round trips, brute force and held-out accuracy on made-up texts."""

from __future__ import annotations

import os
import random
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from cinelake.llm import jaccard_join, packing, piece_codec, pretokens, quality_model, toxicity
from cinelake.llm.token_counts import SegmentTree

ODD = ["", " ", "  ", "a ", "a  b", "▁", "a▁ b\n\n  c\t", "\x00 é ﬁ①　x", "😀 x", "a" * 300 + " b", "I'll  go\r\n", "日本 語"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library():
    model = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    for text, (ids, n, decoded) in zip(ODD, piece_codec.ChunkTable(_file("piece_bpe_32k.model")).encode(ODD)):
        want = model.encode(text)
        assert (ids, n, decoded) == (",".join(map(str, want)), len(want), model.decode(want)), text


def test_pretokens_equal_the_library():
    tokenizer, table = Tokenizer.from_file(_file("byte_bpe_50k.json")), pretokens.PreTokens(_file("byte_bpe_50k.json"))
    for text in [*ODD, "end <|endoftext|> x"]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert table.encode(text) == struct.pack(f"<{len(ids)}I", *ids), text


def test_unseen_pretokens_only_run_the_merges(monkeypatch):
    table, tokenizer = pretokens.PreTokens(_file("byte_bpe_50k.json")), Tokenizer.from_file(_file("byte_bpe_50k.json"))
    # Made-up text with every byte that UTF-8 has up to U+0800, and a few longer characters.
    text = " ".join(map(chr, range(0x800))) + " naïve 東京 🎬🎬 don't\r\n\x00 x1"
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(table, "_encode", None)  # the whole tokenizer, for texts that aren't split
    assert table.encode(text) == b"".join(i.to_bytes(4, "little") for i in expected)


def test_edited_trees_count_like_new_ones():
    table, rng = pretokens.PreTokens(_file("byte_bpe_50k.json")), random.Random(5)
    parts = ["word ", "  ", "\n", "it's ", "42", "é", "...", " the"]
    for k in range(60):
        parts = [*parts[:8], "<|endoftext|>"] if k % 3 == 0 else parts[:8]
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(600)))
        tree = SegmentTree.of(text, table)
        for _ in range(6):
            inserted = "".join(rng.choice(parts) for _ in range(rng.randrange(4)))
            text, _ = tree.edit(text, rng.randrange(len(text) + 1), rng.randrange(9), inserted, table)
            assert tree.total == len(table.encode(text)) // 4


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(120)]
    texts = [None, "", "one two", "One  TWO", "x"]
    for _ in range(60):  # a chain of edits: neighbours are similar, the ends are not
        base = [rng.choice("abcdef") + w[1:] if rng.random() < 0.01 else w for w in base]
        texts.append(" ".join(base))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(frame).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_packing_fills_sequences(spark):
    rng = random.Random(2)
    texts = [None, "", "word " * 5000] + ["word " * rng.randrange(900) for _ in range(400)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.packed_documents(frame).collect()
    used: dict[int, list] = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert len(used) <= 1.03 * sum(r.length for r in rows) / packing.CAPACITY + 1
    table = pretokens.PreTokens(_file("byte_bpe_50k.json"))
    ids = table.encode(texts[2]) + (2).to_bytes(4, "little")
    for r in rows:
        if r.doc_id == 2:
            assert r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)])


def _texts(n, extra, seed):
    """Made-up prose of two-syllable words; `extra` words are mixed in."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "son", "dra", "vel", "nu", "pi", "gor"]
    word = lambda: rng.choice(syllables) + rng.choice(syllables) + rng.choice(["", "n", "s"])
    return [" ".join(rng.choice(extra) if extra and rng.random() < 0.06 else word() for _ in range(80)) for _ in range(n)]


def test_toxicity_on_unseen_texts():
    bad = ["grumblefitz", "snarkwort", "blightoid", "vexmuck"]  # made-up insults
    model = toxicity.fit(_texts(150, bad, 1), _texts(300, [], 2), share=0.2)
    assert sum(model.score(t) >= toxicity.THRESHOLD for t in _texts(50, bad, 3)) >= 45
    assert sum(model.score(t) >= toxicity.THRESHOLD for t in _texts(50, [], 4)) <= 3
    assert 0 <= model.score(None) == model.score("") <= 1


def test_quality_on_unseen_texts(spark):
    good, junk = _texts(80, [], 5), [t.replace(" ", "%% ") for t in _texts(40, [], 6)] + [(t.split()[0] + " ") * 60 for t in _texts(40, [], 7)]
    rows = [(i, t, k) for i, (t, k) in enumerate([(t, 1) for t in good] + [(t, 0) for t in junk])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.train(frame.filter("doc_id % 2 = 0"), frame, "quality")
    scored = quality_model.with_quality(frame.filter("doc_id % 2 = 1"), model).collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) >= 0.95 * len(scored)
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert len({r.score for r in quality_model.with_quality(empty, model).collect()}) == 1


def test_scoring_a_large_batch_takes_little_memory():
    texts = pa.array(_texts(50, [], 8) * 200)
    model = quality_model.QualityModel(np.zeros(1 << quality_model.BUCKET_BITS, np.float32), 0.0)
    tracemalloc.start()
    try:
        assert len(model.scores(texts)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 48 << 20
    finally:
        tracemalloc.stop()
