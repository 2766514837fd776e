"""Tokenizing and packing against the tokenizer itself and the packing's own promises."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from aqpanel.llm.packing import pack, plan_packing, tokenized_pieces, tokenizer_file
from aqpanel.llm.tokens import Encoder, encoded_texts

ODD = [" ", "  ", "'", "s", "'s", "'re", "'ll", "don't", "a", "B", "é", "1", "12", "½", "!", "_", "\n", "\t", " ", "　", "漢",
       "\U0001F600", "'t", "<|endoftext|>", "\r\n", "'d", "x"]


def test_ids_equal_the_tokenizers():
    rng, encoder = random.Random(1), Encoder(tokenizer_file())
    texts = ["".join(rng.choices(ODD, k=rng.randint(0, 12))) for _ in range(20_000)]
    got = list(encoded_texts(encoder, pa.array([*texts, None])))
    want = encoder.tokenizer.encode_batch([*texts, ""], add_special_tokens=False)
    assert len(got) == len(want) and all(g.tolist() == w.ids for g, w in zip(got, want))


def test_plan_places_every_piece_once():
    rng = random.Random(3)
    for _ in range(50):
        capacity = rng.choice([1, 7, 32])
        counts = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(rng.randint(1, 12))}
        ranks, filled = defaultdict(list), defaultdict(list)
        for length, rank, n, sequence, offset in plan_packing(counts, capacity):
            ranks[length] += range(rank, rank + n)
            for k in range(n):
                filled[sequence + k].append((offset, length))
        assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
        for places in filled.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity
        # Best-fit on decreasing lengths is never far above the least possible.
        assert len(filled) <= 1.25 * sum(k * n for k, n in counts.items()) / capacity + 1 + sum(n for k, n in counts.items() if 2 * k > capacity)
    assert plan_packing({}, 8) == []


def test_pieces_rebuild_their_documents(spark):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choices(["one", "two", "don't", "\n", "é"], k=rng.choice([0, 3, 15, 16, 40, 300]))) for i in range(80)} | {90: None, 91: ""}
    rows = [(i, t, "clash") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:1] + [(None, "x", "")], "doc_id long, text string, length string").repartition(3)
    packed = pack(tokenized_pieces(docs, tokenizer_file(), 2, 16), 16).collect()
    encoder, by_doc, by_sequence = Encoder(tokenizer_file()).tokenizer, defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == {*texts, None} and len(by_doc[0]) % 2 == 0
    for i, text in texts.items():
        if i:
            parts = sorted(by_doc[i], key=lambda r: r.piece)
            ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in parts]).tolist()
            assert ids == encoder.encode(text or "", add_special_tokens=False).ids + [2]
            assert [r.piece for r in parts] == list(range(len(parts))) and all(r.length == 16 for r in parts[1:])
            assert [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts)])[:-1].tolist()
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1].tolist()] and ends[-1] <= 16


def test_nothing_to_pack(spark):
    pieces = spark.createDataFrame([], "doc_id long, piece int, length long")
    assert pack(pieces, 8).count() == 0
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, 9)], pieces.schema), 8)
