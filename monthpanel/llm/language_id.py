"""Language of every word, and so of every text, by a linear-chain conditional random field.

Each word's evidence is a sum of learned weights: of its letter trigrams, which
at the word's edges are its affixes, and of the word itself as a lexicon entry.
Learned transitions say how readily the language changes from word to word.
Forward-backward gives each word's probabilities in its context, so text that
switches between languages is labelled word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthpanel.llm.common import free_name, text_blocks, with_column

UNKNOWN = "und"
#: Training passages, taken from all labelled rows by hash, and their length in characters.
PASSAGES, PASSAGE_CHARS = 4000, 400
#: Text labelled at once; its words' arrays take some eighty times as much memory.
BLOCK_BYTES = 3 << 20
EPOCHS, STEP, DECAY = 40, 0.3, 1e-3
SLOT_BITS = 18
BLANK = 32

#: Lower-cases A-Z and turns other ASCII than letters into blanks.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

LANGUAGE = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("known", T.DoubleType())])


def has_letter(text: bytes) -> bool:
    return text.upper() != text.lower() or any(c.isalpha() for c in text.decode())


@dataclass
class Words:
    """Feature slots of all words of some texts, one text after another."""

    trigrams: np.ndarray  # slot per letter
    first: np.ndarray  # first letter of each word
    lexicon: np.ndarray  # slot per word
    counts: np.ndarray  # words per text

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        split = [t.translate(LETTERS).split() for t in texts]
        line = np.frombuffer(b" " + b" ".join(b" ".join(x) for x in split if x) + b" ", np.uint8)
        letter = np.flatnonzero(line != BLANK)
        wide = line.astype(np.uint64)
        code = (wide[letter - 1] << np.uint64(16)) | (wide[letter] << np.uint64(8)) | wide[np.minimum(letter + 1, len(line) - 1)]
        mixed = (code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        first = np.flatnonzero(line[letter - 1] == BLANK)
        place = np.arange(len(letter), dtype=np.uint64)
        place -= np.repeat(first, np.diff(np.append(first, len(letter)))).astype(np.uint64)
        whole = np.add.reduceat(mixed * (2 * place + np.uint64(1)), first) if len(first) else mixed
        shift = np.uint64(64 - SLOT_BITS)
        slots = lambda x: ((x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) >> shift).astype(np.int32)
        return cls(slots(mixed), first, slots(whole), np.array([len(x) for x in split], np.int64))


def forward_backward(evidence: np.ndarray, counts: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward and backward values and the evidence factors of all words.

    ``evidence`` has a row of log weights per word, ``counts`` the words of each
    text, ``move`` the factor of each transition. All texts advance together.
    """
    factor = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    ahead, back = np.empty_like(factor), np.ones_like(factor)
    order = np.argsort(-counts, kind="stable")
    start, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(1, longest + 1), side="right")
    state = None
    for t in range(longest):
        at = start[: active[t]] + t
        state = factor[at] if state is None else (state[: active[t]] @ move) * factor[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    for t in range(longest - 2, -1, -1):
        at = start[: active[t + 1]] + t
        state = (factor[at + 1] * back[at + 1]) @ move.T
        back[at] = state / state.sum(axis=1, keepdims=True)
    return ahead, back, factor


@dataclass
class LanguageModel:
    languages: list[str]
    trigrams: np.ndarray
    lexicon: np.ndarray
    transitions: np.ndarray

    def evidence(self, words: Words) -> np.ndarray:
        letters = self.trigrams[words.trigrams]
        return np.add.reduceat(letters, words.first, axis=0) + self.lexicon[words.lexicon] if len(words.first) else letters

    def word_probabilities(self, words: Words) -> np.ndarray:
        """A row per word: the probability of each language."""
        ahead, back, _ = forward_backward(self.evidence(words), words.counts, np.exp(self.transitions))
        both = ahead * back
        return both / both.sum(axis=1, keepdims=True)

    def identify(self, texts: list[bytes]) -> list[tuple[str, float, float]]:
        """Each text's main language, its mean probability over the words, and how well the words are known.

        The last is the mean of each word's best probability, whatever its language,
        from 0 (all languages are as likely) to 1.
        """
        if not self.languages:
            return [(UNKNOWN, 0.0, 0.0)] * len(texts)
        words = Words.of(texts)
        chances, n_languages = self.word_probabilities(words), len(self.languages)
        chances = np.column_stack([chances, chances.max(axis=1)])
        sums = np.concatenate([np.zeros((1, n_languages + 1)), np.cumsum(chances, axis=0, dtype=float)])
        ends = np.cumsum(words.counts)
        mean = (sums[ends] - sums[ends - words.counts]) / np.maximum(words.counts, 1)[:, None]
        best = mean[:, :-1].argmax(axis=1)
        known = (mean[:, -1] * n_languages - 1) / (n_languages - 1) if n_languages > 1 else mean[:, -1]
        mean, known = np.clip(mean, 0, 1), np.clip(known, 0, 1)
        return [
            (self.languages[b], float(m[b]), float(k)) if n and has_letter(t) else (UNKNOWN, 0.0, 0.0)
            for t, b, m, k, n in zip(texts, best, mean, known, words.counts)
        ]


def fit(passages: list[tuple[str, str]], epochs: int = EPOCHS) -> LanguageModel:
    """Weights that make the labels of the (text, language) passages likely.

    Every chain joins two passages, so that changes of language occur.
    """
    languages = sorted({lang for _, lang in passages})
    texts = [t.encode() for t, _ in passages]
    words = Words.of(texts)
    label = np.repeat([languages.index(lang) for _, lang in passages], words.counts).astype(np.int64)
    chains = np.add.reduceat(words.counts, np.arange(0, len(texts), 2)) if texts else words.counts
    n, size = len(languages), 1 << SLOT_BITS
    model = LanguageModel(languages, np.zeros((size, n), np.float32), np.zeros((size, n), np.float32), np.zeros((n, n), np.float32))
    if not len(words.first):
        return LanguageModel([], model.trigrams, model.lexicon, model.transitions)
    truth = np.eye(n, dtype=np.float32)[label]
    inner = np.ones(len(label), bool)
    inner[np.cumsum(chains)[chains > 0] - 1] = False
    inner = np.flatnonzero(inner)
    letters = np.diff(np.append(words.first, len(words.trigrams)))
    seen = [np.full_like(w, 1e-8) for w in (model.trigrams, model.lexicon, model.transitions)]
    for _ in range(epochs):
        move = np.exp(model.transitions)
        ahead, back, factor = forward_backward(model.evidence(words), chains, move)
        both = ahead * back
        wrong = truth - both / both.sum(axis=1, keepdims=True)
        into = factor[inner + 1] * back[inner + 1]
        into /= ((ahead[inner] @ move) * into).sum(axis=1, keepdims=True)
        spread = np.repeat(wrong, letters, axis=0)
        total = lambda slots, values: np.stack([np.bincount(slots, values[:, k], size) for k in range(n)], axis=1)
        slopes = [
            total(words.trigrams, spread) - DECAY * model.trigrams,
            total(words.lexicon, wrong) - DECAY * model.lexicon,
            truth[inner].T @ truth[inner + 1] - move * (ahead[inner].T @ into),
        ]
        for weights, slope, squares in zip((model.trigrams, model.lexicon, model.transitions), slopes, seen):
            squares += slope**2
            weights += STEP * slope / np.sqrt(squares)
    return model


def train(labelled: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", passages: int = PASSAGES) -> LanguageModel:
    """A model of the languages in ``labelled``, from one short passage of each of at most ``passages`` rows.

    Rows are chosen, and the place of the passage in the text, by a hash; rows
    without text or language are left out. The hash first thins the rows to little
    more than needed, so that what reaches the driver does not grow with them.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    share = 1.5 * passages / max(1, labelled.count())
    order = F.xxhash64(key, lang, text)
    place = F.pmod(F.xxhash64(key, F.lit("place")), F.greatest(F.lit(1), F.length(text) - PASSAGE_CHARS)).cast("int") + 1
    taken = (
        labelled.where(F.pmod(order, F.lit(1 << 30)) < share * (1 << 30))
        .select(order.alias("order"), F.substring(text, place, F.lit(PASSAGE_CHARS)).alias("text"), F.col(lang).alias("lang"))
        .orderBy("order", "text", "lang")
        .limit(passages)
    )
    return fit([(r["text"], r["lang"]) for r in taken.collect()])


def with_language(docs: DataFrame, model: LanguageModel, result: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``result``: main language, its score and how well
    the words are known, both from 0 to 1.

    A null text or one without a letter is ``und`` with zeros, and so is every
    text if nothing was learned. Other columns pass through; ``result`` must be a
    new name. No rows give none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text, BLOCK_BYTES):
            found = [dict(zip(LANGUAGE.names, x)) for x in shared.value.identify(texts)]
            kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("known", pa.float64())])
            yield with_column(part, result, pa.array(found, kind))

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(result, LANGUAGE)]))


def keep_known_languages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", min_known: float = 0.05) -> DataFrame:
    """``docs`` in the languages that their labels name.

    Text that mixes these languages stays, however many they are: each word counts
    with the language that explains it best. Rejected is text without a letter, and
    text whose words are about as likely in every language.
    """
    result = free_name(docs, "language")
    found = with_language(docs, train(docs, key=key, text=text, lang=lang), result, text)
    return found.where((F.col(f"{result}.lang") != UNKNOWN) & (F.col(f"{result}.known") >= min_known)).drop(result)
