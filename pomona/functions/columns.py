"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and can be pushed or pruned by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six image extensions the archive pruning looks at (lower case, with dot).
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png", ".webp", ".bmp", ".tiff")

# Whitespace characters that a label normalisation collapses: space, tab,
# line feed, vertical tab, form feed, carriage return (no-break space is kept).
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)


def folder_of(path: Column | str) -> Column:
    """Everything before the last '/' of a path."""
    return F.regexp_extract(_c(path), r"^(.*)/[^/]*$", 1)


def label_from_path(path: Column | str) -> Column:
    """Name of the immediate parent folder: the text between the last two '/'."""
    return F.regexp_extract(_c(path), r"([^/]*)/[^/]*$", 1)


def is_listed_jpg(path: Column | str) -> Column:
    """File name ends in '.jpg' (exact case) and does not start with '_' or '.'.

    These are the files a binary-file scan with ``pathGlobFilter='*.jpg'``
    returns: the glob is case-sensitive and Hadoop hides '_' and '.' names.
    """
    name = file_name(path)
    return name.endswith(".jpg") & ~name.startswith("_") & ~name.startswith(".")


def lower_extension(path: Column | str) -> Column:
    """Lower-cased text from the last '.' of the file name, dot included, or ''."""
    return F.lower(F.regexp_extract(file_name(path), r"(\.[^.]*)$", 1))


def is_image_extension(path: Column | str) -> Column:
    return lower_extension(path).isin(*IMAGE_EXTENSIONS)


def collapse_whitespace(col: Column | str) -> Column:
    """Each maximal run of ASCII whitespace becomes one space; nothing is trimmed."""
    return F.regexp_replace(_c(col), WHITESPACE_CLASS + "+", " ")


def canonical_label(col: Column | str) -> Column:
    """Case- and whitespace-insensitive form of a label: no-break spaces become
    spaces, whitespace runs collapse, ends are trimmed, then lower case."""
    spaced = F.regexp_replace(_c(col), "\u00a0", " ")
    return F.lower(F.trim(collapse_whitespace(spaced)))


def unit_hash(salt: str, key: Column | str) -> Column:
    """Reproducible uniform draw in [0, 1): the first 8 hex digits of
    md5(salt || key) read as an integer, divided by 2^32.

    Depends only on the key, so splits and samples do not change with row
    order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(salt), _c(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_of(key: Column | str, seed: int = 42, test_share: float = 0.2) -> Column:
    """'test' when the seeded draw is at least 1 - test_share, else 'train'."""
    u = unit_hash(f"{seed}:", key)
    return F.when(u >= F.lit(1.0 - test_share), F.lit("test")).otherwise(F.lit("train"))


def hamming_distance(a: Column | str, b: Column | str, words: int = 4) -> Column:
    """Number of differing bits between two hashes stored as arrays of longs."""
    a, b = _c(a), _c(b)
    total = None
    for w in range(words):
        term = F.bit_count(F.element_at(a, w + 1).bitwiseXOR(F.element_at(b, w + 1)))
        total = term if total is None else total + term
    return total.cast("int")


def hash_bit(hash_col: Column | str, i: int) -> Column:
    """Bit i of a 256-bit hash, most significant bit first within each word."""
    word = F.element_at(_c(hash_col), i // 64 + 1)
    return F.shiftrightunsigned(word, 63 - (i % 64)).bitwiseAND(F.lit(1)).cast("int")


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance between two numeric arrays, in double."""
    diffs = F.zip_with(_c(a), _c(b), lambda x, y: (x.cast("double") - y.cast("double")) ** 2)
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    return F.sqrt(squared_distance(a, b))


def cosine_similarity(a: Column | str, b: Column | str) -> Column:
    """Cosine of two vectors of equal length, summed in double precision."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")),
                           F.lit(0.0), lambda total, v: total + v)
    left, right = _c(a), _c(b)
    return dot(left, right) / (F.sqrt(dot(left, left)) * F.sqrt(dot(right, right)))


def pad_or_truncate(col: Column | str, n: int, fill: float = 0.0) -> Column:
    """First n values followed by ``fill`` up to length n; NULL stays NULL."""
    c = _c(col)
    padded = F.concat(c, F.array_repeat(F.lit(fill).cast("float"), F.lit(n)))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.slice(padded, 1, n))


def majority_vote(first: Column | str, second: Column | str, third: Column | str) -> Column:
    """The class two of three models agree on, else the first model's."""
    a, b, c = _c(first), _c(second), _c(third)
    return F.when(b == c, b).otherwise(a)


def has_nan(col: Column | str) -> Column:
    return F.exists(_c(col), lambda x: F.isnan(x))


def all_zero(col: Column | str) -> Column:
    """True for a non-empty array whose values are all 0."""
    c = _c(col)
    return (F.size(c) > 0) & F.forall(c, lambda x: x == 0)
