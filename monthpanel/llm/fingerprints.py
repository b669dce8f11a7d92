"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they stand in it: each word is as
many units as its weight. Every unit throws one dart per round, always the same
ones, at a random sample, and a sample keeps the first dart that hits it. Two
texts have the same sample with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones. A
text throws until all samples are hit, so a long text needs a single round.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A similarity of 0.8 is estimated with a standard error of 0.035.
SAMPLES = 128
#: Darts for each sample: with 9, one text in 60 misses a sample and throws again; with 72, one in 10**29.
DARTS, MORE_DARTS = 9, 72
#: A dart is a number: its sample in the first 7 bits, its round in the next 14, then bits that order darts and name them.
ROUND_AT, ROUND_BITS = 43, 14


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    """Hashes of the words, ascending; a text without words has one empty word."""
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    words = F.filter(F.split(lower, r"[ \t-\r]+"), lambda w: w != "")
    words = _let(words, lambda w: F.when(F.size(w) > 0, w).otherwise(F.array(F.lit(""))))
    return F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))


def _units(words: Column) -> Column:
    """A hash for each unit of the ascending ``words``: equal words are the first, second and further units of one."""
    places = F.sequence(F.lit(0), F.size(words) - 1)
    starts = F.filter(places, lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))

    def of_word(starts: Column) -> Column:
        last = lambda k: F.coalesce(F.get(starts, k + 1), F.size(words)) - 1
        return F.transform(starts, lambda at, k: F.transform(F.sequence(at, last(k)), lambda i: F.xxhash64(F.get(words, i), i - at)))

    return F.flatten(_let(starts, of_word))


def _first_hits(units: Column, samples: int, darts: int) -> Column:
    """The first dart that hits each sample, when ``darts`` are thrown for each."""
    sample_at = 64 - (samples.bit_length() - 1)
    of_dart = F.lit(~(((1 << ROUND_BITS) - 1) << ROUND_AT))
    last = F.ceil(F.lit(darts * samples) / F.size(units)) - 1
    rounds = F.sequence(F.lit(0).cast("long"), F.shiftleft(last, ROUND_AT), F.lit(1 << ROUND_AT))
    thrown = F.transform(rounds, lambda r: F.transform(units, lambda u: F.xxhash64(u, r).bitwiseAND(of_dart).bitwiseOR(r)))
    other = lambda x, y: F.shiftrightunsigned(x.bitwiseXOR(y), sample_at) != 0
    return _let(F.sort_array(F.flatten(thrown)), lambda all: F.filter(all, lambda x, i: (i == 0) | other(x, F.get(all, i - 1))))


def signature(text: str | Column, samples: int = SAMPLES) -> Column:
    """An array with a 32-bit name for each sample of a text; ``samples`` is a power of two up to 128."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def hits(units: Column) -> Column:
        few = _first_hits(units, samples, DARTS)
        return _let(few, lambda x: F.when(F.size(x) == samples, x).otherwise(_first_hits(units, samples, MORE_DARTS)))

    found = _let(_let(_words(text), _units), hits)
    return F.transform(found, lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)))


def with_signatures(docs: DataFrame, results: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``docs`` with a signature, an array with one integer per sample, for each text column.

    ``results`` maps the names of new columns to those of texts. Words are split
    at ASCII white space, A-Z lower-cased. Equal texts have equal signatures. A
    null, empty or blank text is a text of one empty word, like only to its own
    kind. All rows and other columns stay.
    """
    return docs.select("*", *[signature(docs[text], samples).alias(name) for name, text in results.items()])


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal samples: an estimate of the generalised Jaccard similarity."""
    same = F.zip_with(a, b, lambda x, y: F.when(x == y, 1.0).otherwise(0.0))
    return F.aggregate(same, F.lit(0.0), lambda n, x: n + x) / F.size(a)


def as_text(signature: str | Column) -> Column:
    """Eight hexadecimal digits per sample."""
    digits = F.transform(signature, lambda x: F.lpad(F.hex(x), 8, "0"))
    return F.lower(F.array_join(digits, ""))
