"""Packed sequences: every token once, no gaps, and about as few sequences as there can be."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthpanel.llm.packing import WordTokens, pack, plan

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequences(places, counts):
    """The pieces of each sequence as (offset, length), from a plan."""
    out = defaultdict(list)
    for length, n in enumerate(counts):
        mine = places[places["length"] == length]
        for number in range(n):
            at = mine[np.searchsorted(mine["first"], number, side="right") - 1]
            turn, place = divmod(number - at["first"], at["each"])
            out[at["sequence"] + turn].append((at["offset"] + place * length, length))
    return out


@pytest.mark.parametrize("size,seed", [(s, k) for s in (1, 7, 30, 100) for k in range(6)])
def test_plan_fills_sequences_without_gaps(size, seed):
    rng = np.random.default_rng(seed)
    counts = np.append(0, rng.integers(0, [2, 5, 40, 3, 9, 200][seed], size))
    found = sequences(plan(counts, size), counts)
    for pieces in found.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    assert sorted(n for pieces in found.values() for _, n in pieces) == np.repeat(np.arange(size + 1), counts).tolist()
    least = -(-int(counts @ np.arange(size + 1)) // size)
    assert len(found) <= max(least, counts[size // 2 + 1 :].sum()) * 1.05 + 1


def test_pairs_and_triples_close_gaps_exactly():
    counts = np.bincount([60, 25, 15, 70, 10, 11, 9, 100, 97, 3], minlength=101)
    assert len(sequences(plan(counts, 100), counts)) == 4


def test_words_tokenized_alone_give_the_tokens_of_the_text():
    rng = random.Random(1)
    odd = ["Ab", "'s", "it's", "ΟΔΟΣ", "é", "́x", " ", "a b", "<|endoftext|>", "x<|startoftext|>Y", "\x1f", "12", "...", "ß", "İ", "語彙", "̸=",
           "don't.", "Été!?", "H̱i.", "<|ENDOFTEXT|>", "a|B|", "|", "».", "x'", "n° 5°."]
    whole, by_word = Tokenizer.from_file(TOKENIZER), WordTokens(TOKENIZER)
    texts = ["".join(rng.choice(odd) + rng.choice([" ", "\n", "\t ", "  "]) for _ in range(rng.randrange(12))) for _ in range(300)]
    for text, ids in zip(texts, by_word([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_every_token_of_every_row_is_packed_once(spark):
    texts = [None, "", "one two three", "one two three", "word " * 300, "Ünï " * 40, " \n"] * 3
    docs = spark.createDataFrame([(i % 5, t, "x", 1.5) for i, t in enumerate(texts)], "doc_id int, text string, Length string, other double")
    rows = pack(docs.repartition(3), TOKENIZER, size=64).orderBy("sequence_id", "offset").collect()
    assert rows[0].other == 1.5
    ends = defaultdict(int)
    for r in rows:
        assert r.offset == ends[r.sequence_id] and len(r.ids) == 4 * r.length
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    whole = Tokenizer.from_file(TOKENIZER)
    want = [i for t in texts for i in [*whole.encode(t or "", add_special_tokens=False).ids, 1]]
    assert sorted(np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist()) == sorted(want)
    assert pack(docs.where(F.lit(False)), TOKENIZER).count() == 0
