"""Byte-level BPE encoding by a transducer, and streaming decoding.

The merges of a vocabulary accept exactly one way to cut a string into tokens,
and that way is recognised locally: a sequence is right when every two
neighbours stay apart if the two are merged alone. So a nondeterministic
machine reads bytes, guesses token ends and checks neighbours; its determinised
states are made when first reached. A state holds the cuts still possible, and
a token is emitted once all of them agree on it, at most one longest token later.
The last emitted token is kept beside the state and not in it: only whether the
next token may follow it matters, so an arc has one target for each answer.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.text_kernels import batch_slices
from pomona.operators.images import ship_library
from pomona.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: What is tokenised separately: contractions, words, numbers and other marks
#: with a blank before them, and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
MAX_STATES = 400_000
MAX_PAIRS = 1_000_000
MAX_KNOWN_PARTS = 500_000
DECODE_BLOCK = 65_536


def merge_ranks(ranks: dict[bytes, int], data: bytes) -> list[int]:
    """Tokens of a short string by its merges, lowest rank first."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > 1:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], 1 << 40))
        if parts[best] + parts[best + 1] not in ranks:
            break
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return [ranks[p] for p in parts]


class BpeTransducer:
    """Deterministic encoder whose states and arcs are built on demand.

    A state is a tuple of cuts, each cut being the tokens it has beyond those
    emitted and the node of its unfinished token in the trie of all tokens (0
    between tokens).
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self._children: dict[int, int] = {}
        self._ends = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                step = node << 8 | byte
                node = self._children.get(step)
                if node is None:
                    node = self._children[step] = len(self._ends)
                    self._ends.append(-1)
            self._ends[node] = rank
        self._made_of: dict[int, tuple[int, int]] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._arcs: dict[int, tuple] = {}
        self._number((((), 0),))

    def _number(self, cuts: tuple) -> int:
        number = self._numbers.get(cuts)
        if number is None:
            number = self._numbers[cuts] = len(self._states)
            self._states.append(cuts)
        return number

    def _forget(self, state: int) -> int:
        """Drop all states but the first and a given one; returns its new number."""
        kept = self._states[state]
        self._numbers.clear()
        self._states.clear()
        self._arcs.clear()
        self._number((((), 0),))
        return self._number(kept)

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes a token (itself twice for a byte,
        -1 twice for a token that its own merges never reach)."""
        data, halves = self.tokens[token], (token, token)
        if len(data) > 1:
            halves = (-1, -1)
            for at in range(1, len(data)):
                left, right = self.ranks.get(data[:at]), self.ranks.get(data[at:])
                if left is not None and right is not None and max(left, right) < token \
                        and merge_ranks(self.ranks, data) == [token] and self._stay_apart(left, right, token):
                    halves = (left, right)
                    break
        self._made_of[token] = halves
        return halves

    def _stay_apart(self, left: int, right: int, limit: int = 1 << 40) -> bool:
        """Whether two tokens stay apart under merges of a rank below ``limit``.

        Goes back in time: the token merged last is replaced by its half at the
        boundary. Two parts that stood side by side until a rank would have been
        merged if their own merge has a lower one.
        """
        made_of, tokens, ranks = self._made_of, self.tokens, self.ranks
        if (made_of.get(right) or self._halves(right))[0] < 0:
            return False
        while left >= 0:
            joined = ranks.get(tokens[left] + tokens[right])
            if joined is not None and joined < limit:
                return False
            inner_left = (made_of.get(left) or self._halves(left))[1]
            inner_right = (made_of.get(right) or self._halves(right))[0]
            if inner_right == right:
                if inner_left == left:
                    return True
                limit, left = left, inner_left
            elif inner_left != left and left > right:
                limit, left = left, inner_left
            else:
                limit, right = right + 1, inner_right
        return True

    def _can_follow(self, left: int, right: int) -> bool:
        if len(self._apart) > MAX_PAIRS:
            self._apart.clear()
        answer = self._apart[left, right] = self._stay_apart(left, right)
        return answer

    def _target(self, cuts: list[tuple]) -> tuple[int, tuple]:
        """The state for some cuts, without the tokens that they agree on, and those tokens."""
        emitted = ()
        if all(done for done, _ in cuts):
            emitted = tuple(os.path.commonprefix([done for done, _ in cuts]))
            cuts = [(done[len(emitted):], node) for done, node in cuts]
        return self._number(tuple(cuts)), emitted

    def _arc(self, state: int, byte: int) -> tuple[int, int, tuple, int, tuple]:
        """A token that may end here right after the last emitted one (-1 if none), then the next
        state and the emitted tokens if it can't follow that, and those if it can."""
        if len(self._states) > MAX_STATES:
            state = self._forget(state)
        without, with_token, asked = [], [], -1
        for done, node in self._states[state]:
            node = self._children.get(node << 8 | byte)
            if node is None:
                continue
            token, cuts = self._ends[node], [(done, node)]
            if token >= 0 and done:
                answer = self._apart.get((done[-1], token))
                if self._can_follow(done[-1], token) if answer is None else answer:
                    cuts.append(((*done, token), 0))
            without += cuts
            with_token += cuts
            if token >= 0 and not done:
                asked = token
                with_token.append(((token,), 0))
        no = self._target(without)
        yes = self._target(with_token) if asked >= 0 else no
        arc = self._arcs[state << 8 | byte] = (asked, *no, *yes)
        return arc

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one part of a text."""
        state, last, out, arcs, apart = 0, -1, [], self._arcs, self._apart
        for byte in data:
            asked, state, emitted, other, also = arcs.get(state << 8 | byte) or self._arc(state, byte)
            if asked >= 0:
                answer = apart.get((last, asked))
                if self._can_follow(last, asked) if answer is None else answer:
                    state, emitted = other, also
            if emitted:
                out.extend(emitted)
                last = emitted[-1]
        out.extend(next(done for done, node in self._states[state] if not node))
        return out


class TextCodec:
    """Whole texts to token ids, written as decimal numbers with commas, and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._transducer = BpeTransducer(ranks)
        self._split = regex.compile(pattern)
        self._bytes = {str(i): t for t, i in ranks.items()}
        self._parts: dict[str, str] = {}

    def _encode_part(self, part: str) -> str:
        numbers = ",".join(map(str, self._transducer.encode(part.encode("utf-8"))))
        if len(self._parts) >= MAX_KNOWN_PARTS:
            self._parts.clear()
        if len(part) <= 64:
            self._parts[part] = numbers
        return numbers

    def encode(self, text: str) -> str:
        parts = self._split.findall(text)
        ids = list(map(self._parts.get, parts))
        if None in ids:
            ids = [self._parts.get(part) or self._encode_part(part) if n is None else n for part, n in zip(parts, ids)]
        return ",".join(ids)

    def decode(self, numbers: str):
        """Yield text as its bytes arrive; characters split between tokens wait
        in the decoder's state."""
        machine = codecs.getincrementaldecoder("utf-8")()
        ids = numbers.split(",") if numbers else []
        for at in range(0, len(ids), DECODE_BLOCK):
            yield machine.decode(b"".join(map(self._bytes.__getitem__, ids[at:at + DECODE_BLOCK])))
        yield machine.decode(b"", final=True)


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


_CODECS: dict[int, TextCodec] = {}


def encode_documents(documents: DataFrame, ranks_file: bytes, key: str = "doc_id", text: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Columns: ``key``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas), ``decoded_sha256`` (of the decoded bytes) and, unless left out, ``ids``.
    A null text counts as empty: no tokens, and digests of the empty string.
    """
    spark = documents.sparkSession
    ship_library(spark)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = spark.sparkContext.broadcast(ranks_file)

    def encode(batches):
        name = hash(shared.value)
        if name not in _CODECS:
            _CODECS.clear()
            _CODECS[name] = TextCodec(parse_ranks(shared.value))
        codec = _CODECS[name]
        for batch in batches:
            for part in batch_slices(batch, "text"):
                counts, coded, decoded, ids = [], [], [], []
                for value in part.column("text").to_pylist():
                    numbers = codec.encode(value or "")
                    counts.append(numbers.count(",") + 1 if numbers else 0)
                    coded.append(hashlib.sha256(numbers.encode()).hexdigest())
                    digest = hashlib.sha256()
                    for piece in codec.decode(numbers):
                        digest.update(piece.encode("utf-8"))
                    decoded.append(digest.hexdigest())
                    if with_ids:
                        ids.append([int(i) for i in numbers.split(",")] if numbers else [])
                columns = [part.column("key"), pa.array(counts, pa.int64()), pa.array(coded, pa.string()),
                           pa.array(decoded, pa.string())]
                names = ["key", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(encode, schema + ", ids array<int>" * with_ids).withColumnRenamed("key", key)


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = file.read()
    return encode_documents(read_table(spark, tables_dir, "documents"), ranks, with_ids=False)
