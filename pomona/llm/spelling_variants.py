"""Groups the spelling variants of a corpus's words with an index of variable-length grams.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Every word is cut into grams in such a way that one edit touches exactly one of them, so near
words share all others, and merging the lists of those others gives few candidates. Where
the cut lies depends on frequency: words start with two grams, and as long as what remains
beside a gram is frequent by a pruned dictionary, that gram is cut in two. Both words of a
near pair come to the same cuts, as these depend only on letters that the two share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.text_kernels import BYTE_CODES, batch_slices, mix
from pomona.operators.images import ship_library
from pomona.session import reliable_checkpoint

MIN_LETTERS = 5
MIN_COUNT = 3
#: A form has to be this many times as frequent as its variant.
DOMINANCE = 2
#: About how many words the gram dictionary is made from, chosen by hash; all words are indexed with it.
SAMPLE_WORDS = 1 << 18
#: Grams are cut while what lies beside them is found more often than this in the sample.
FREQUENT = 8
#: Distinct words counted in a task before their counts are passed on.
WORDS_AT_ONCE = 1 << 18

_LETTERS = re.compile("[a-zÀ-ÿ]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def lower_ascii(text: str) -> str:
    """Lower-case A to Z and leave all other characters alone."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")


def _count(min_letters: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])
            words.clear()
            return batch

        for batch in batches:
            for part in batch_slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    if text:
                        words.update(w for w in _LETTERS.findall(lower_ascii(text)) if len(w) >= min_letters)
                if len(words) > WORDS_AT_ONCE:
                    yield passed_on()
        yield passed_on()
    return count


def count_words(documents: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for all runs of Latin letters that are long and frequent enough."""
    ship_library(documents.sparkSession)
    return (documents.select(F.col(text).alias("text")).mapInArrow(_count(min_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class Letters:
    """Hashes of the beginnings and ends of words, each by its number of letters."""

    def __init__(self, words: list[str]) -> None:
        self.sizes = np.array([len(w) for w in words], dtype=np.int64)
        self.start = np.cumsum(self.sizes) - self.sizes
        codes = BYTE_CODES[np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)]
        place = np.arange(len(codes)) - np.repeat(self.start, self.sizes)
        power = np.cumprod(np.full(self.sizes.max(initial=0) + 1, BYTE_CODES[0], dtype=np.uint64), dtype=np.uint64)
        zero = np.zeros(1, dtype=np.uint64)
        self.ahead = np.concatenate([zero, np.cumsum(codes * power[place], dtype=np.uint64)])
        self.back = np.concatenate([zero, np.cumsum(
            codes * power[np.repeat(self.sizes, self.sizes) - place], dtype=np.uint64)])

    def beside(self, word: np.ndarray, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Hashes of what is left of words without the gram from ``low`` to ``high``, places
        counted in the longer word of a pair, which has ``letters``."""
        start, end = self.start[word], self.start[word] + self.sizes[word]
        before = self.ahead[start + low] - self.ahead[start]
        after = self.back[end] - self.back[end - (letters - high)]
        where = (letters << 40 | low << 20 | high).astype(np.uint64)
        return mix(mix(before + where) + after)


def cut_grams(words: list[str], more: int, is_frequent: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers, and hashes of what lies beside each of their final grams.

    ``more`` is 0 to pair words with those of at most their own length, and 1 to pair them with
    words that have a letter more. ``is_frequent`` tells of hashes whether to cut on.
    """
    letters = Letters(words)
    word = np.flatnonzero(letters.sizes)
    low, high = np.zeros(len(word), dtype=np.int64), letters.sizes[word] + more
    numbers, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    while len(word):
        half = (low + high) // 2
        word, low, high = np.tile(word, 2), np.concatenate([low, half]), np.concatenate([half, high])
        some = high > low
        word, low, high = word[some], low[some], high[some]
        beside = letters.beside(word, letters.sizes[word] + more, low, high)
        cut = is_frequent(beside) & (high - low > 1)
        numbers.append(word[~cut])
        hashes.append(beside[~cut])
        word, low, high = word[cut], low[cut], high[cut]
    return np.concatenate(numbers), np.concatenate(hashes)


def gram_dictionary(words: list[str], frequent: int = FREQUENT) -> np.ndarray:
    """Hashes of all that is found more than ``frequent`` times beside a gram, in order."""
    found = []

    def is_frequent(hashes: np.ndarray) -> np.ndarray:
        values, place, n = np.unique(hashes, return_inverse=True, return_counts=True)
        found.append(values[n > frequent])
        return (n > frequent)[place]

    for more in (0, 1):
        cut_grams(words, more, is_frequent)
    return np.unique(np.concatenate([np.empty(0, np.uint64), *found]))


def _list_words(dictionary: np.ndarray) -> Callable:
    """Lists every word by what lies beside its grams, once for words of its own length or
    less, and once for words with a letter more."""
    def is_frequent(hashes: np.ndarray) -> np.ndarray:
        if not len(dictionary):
            return np.zeros(len(hashes), dtype=bool)
        return dictionary[np.minimum(np.searchsorted(dictionary, hashes), len(dictionary) - 1)] == hashes

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for more in (0, 1):
                number, hashes = cut_grams(batch.column("word").to_pylist(), more, is_frequent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column("word").take(pa.array(number)),
                     batch.column("n").take(pa.array(number)), pa.array(np.full(len(number), more == 0))],
                    ["beside", "word", "n", "full"])
    return list_words


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of near words: ``word``, ``near`` and ``near_n``, its count.

    Takes distinct words of Latin letters with their counts ``n``.
    """
    ship_library(words.sparkSession)
    share = SAMPLE_WORDS / max(words.count(), SAMPLE_WORDS)
    sampled = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = words.where(sampled).select("word").toPandas()["word"].tolist()
    listed = words.select("word", "n").mapInArrow(
        _list_words(gram_dictionary(sample)), "beside long, word string, n long, full boolean")
    a, b = listed.where("full").alias("a"), listed.alias("b")
    once = ~F.col("b.full") | (F.col("a.word") < F.col("b.word"))
    near = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = a.join(b, (F.col("a.beside") == F.col("b.beside")) & once & near).select(
        F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
    pairs = pairs.distinct()
    return pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every counted word.

    ``form`` is the most frequent near word (of equals the first in code-point order) if it is
    at least ``dominance`` times as frequent as the word, else null. ``root`` is the end of
    the chain of forms, the word itself if it has none.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    better = -F.col("best.less") >= dominance * F.col("n")
    found = reliable_checkpoint(found.select(
        "word", F.when(better, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, -F.col("best.less")).alias("form_n")))

    roots = reliable_checkpoint(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:  # every pass doubles the length of the chains that are followed
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = reliable_checkpoint(roots.join(ahead, "root", "left"))
        if longer.where("next is not null").isEmpty():
            break
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """The words of all texts grouped by spelling, see ``group_variants``.

    Words are runs of Latin letters, of which only A to Z are lower-cased. Null and empty texts
    have none, repeated rows count each time, and other columns are ignored.
    """
    return group_variants(reliable_checkpoint(count_words(documents, text)))
