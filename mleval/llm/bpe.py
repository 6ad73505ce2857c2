"""Byte-level BPE encoding and decoding by a walk over the trie of words.

The encoding of a text is fixed by the last token of each of its prefixes:
what stands before that token is the encoding of a shorter prefix. A token can
be the last one if it ends there and would not merge differently with the last
token before it. Exactly one token passes.

Sorted words are the trie of their prefixes in depth-first order. The states
on the path to the current node are kept in a list, so a prefix that many
words share is worked out once.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mleval.llm.pieces import PieceTable
from mleval.llm.words import text_slices

#: Contractions, then letters, digits or other signs with an optional space before, then white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

#: Pairs of tokens that an encoder remembers.
MOST_PAIRS = 1 << 17
#: Words that it remembers. Most words of a corpus are rare, and idle workers
#: keep their memory while Spark runs other work.
MOST_WORDS = 200_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable Latin-1
    characters are themselves, the other bytes follow from code point 256."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merge ranks of a byte-level BPE file of the `tokenizers` library."""

    def __init__(self, text: str):
        model = json.loads(text)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in model["model"]["vocab"].items() if t not in self.special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, self.ids))
        self.made = {token: (-1, b"", b"") for token in self.ids if len(token) == 1}
        self.made |= {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        #: Every token has one merge, and its parts are made by earlier ones.
        self.ordered = len(self.made) == 256 + len(self.ranks) and all(
            self.made.get(part, (rank,))[0] < rank for rank, *parts in self.made.values() if rank >= 0 for part in parts
        )

    def merge(self, text: bytes) -> list[bytes]:
        """Apply the merges to a short text one by one, lowest rank first."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens that are encoded as themselves remain two tokens
        side by side.

        Takes back their merges, the last one first. At each step the parts
        that touch must not have had an earlier merge with each other; of equal
        merges, the left one comes first."""
        if not self.ordered:
            return self.merge(left + right) == [left, right]
        before = len(self.ranks)
        while self.ranks.get((left, right), before) >= before:
            (rank, _, tail), (other, head, _) = self.made[left], self.made[right]
            if rank > other:
                before, left = rank, tail
            elif other >= 0:
                before, right = other + 1, head
            else:
                return True
        return False


class TrieEncoder:
    """Encodes lists of distinct words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.whole: dict[int, bool] = {}  # tokens that are encoded as themselves
        names = vocabulary.tokens
        #: Of two tokens, given as one number, which takes less memory than their texts.
        self.apart = lru_cache(MOST_PAIRS)(lambda pair: vocabulary.stay_apart(names[pair >> 32], names[pair & 0xFFFFFFFF]))

    def __call__(self, words: list[str]) -> list[list[int]]:
        special, names = self.vocabulary.special, self.vocabulary.tokens
        encoded: dict[str, list[int]] = {w: [special[w]] for w in words if w in special}
        path, last = b"", [-1]  # last token of each prefix of the path
        for word, name in sorted((w.encode(), w) for w in words if w not in special):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            self.extend(last, word)
            path, end, tokens = word, len(word), []
            while end:
                tokens.append(last[end])
                end -= len(names[last[end]])
            encoded[name] = tokens[::-1]
        return [encoded[w] for w in words]

    def extend(self, last: list[int], word: bytes) -> None:
        """Append the last token of each longer prefix of the word: the one
        that ends there and fits the last token before it."""
        find, longest, whole, apart = self.vocabulary.ids.get, self.vocabulary.longest, self.whole, self.apart
        for end in range(len(last), len(word) + 1):
            for start in range(max(0, end - longest), end):
                token = find(word[start:end])
                if token is not None:
                    if token not in whole:
                        whole[token] = self.vocabulary.merge(word[start:end]) == [word[start:end]]
                    if whole[token] and (not start or apart(last[start] << 32 | token)):
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary has no token for byte {word[end - 1]}")


def split_pieces(text: str, pattern: regex.Pattern, special: list[str]) -> list[str]:
    """Words of a text; special tokens are words and split the rest."""
    if not any(s in text for s in special):
        return pattern.findall(text)
    parts = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text)
    return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else pattern.findall(part))]


@lru_cache(maxsize=1)
def vocabulary_of(model: str) -> Vocabulary:
    """The vocabulary of a file's content. A Python worker keeps it for its
    next tasks."""
    return Vocabulary(model)


@lru_cache(maxsize=1)
def piece_table(model: str) -> PieceTable:
    """The words of a vocabulary, kept likewise."""
    return PieceTable(TrieEncoder(vocabulary_of(model)), MOST_WORDS)


def _vocabulary(spark: SparkSession, path: str):
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())  # a vocabulary, which no data make larger


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add the token ids of every text to `docs`.

    `tokenizer_file` is a byte-level BPE file of the `tokenizers` library, on
    the machine that starts the job. Adds `n_tokens` and `token_ids` (binary,
    little-endian unsigned 32-bit integers), replacing columns of these names.
    Strings of special tokens become their ids. Null and empty texts have no
    tokens. Rows keep their order and number, and an empty table stays
    empty."""
    data = _vocabulary(docs.sparkSession, tokenizer_file)

    def run(batches):
        table, pattern, special = piece_table(data.value), regex.compile(PATTERN), list(vocabulary_of(data.value).special)
        for batch in text_slices(batches, text_col):
            texts = [split_pieces(t or "", pattern, special) for t in batch.column(text_col).to_pylist()]
            ids, starts = table.encode_texts(texts)
            binary = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(4 * starts), pa.py_buffer(ids)])
            added = [pa.array(np.diff(starts)), binary.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "n_tokens", "token_ids"])

    rows = docs.drop("n_tokens", "token_ids")
    schema = rows.withColumns({"n_tokens": F.lit(None).cast("long"), "token_ids": F.lit(None).cast("binary")}).schema
    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add the text of `token_ids` as column `decoded`, special tokens included.

    Bytes that are no UTF-8 become replacement characters, and null ids give
    an empty text."""
    data = _vocabulary(encoded.sparkSession, tokenizer_file)

    def run(batches):
        tokens = vocabulary_of(data.value).tokens
        for batch in text_slices(batches, ids_col):
            ids = [np.frombuffer(x or b"", dtype="<u4").tolist() for x in batch.column(ids_col).to_pylist()]
            texts = [b"".join(map(tokens.__getitem__, x)).decode("utf-8", "replace") for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    rows = encoded.drop("decoded")
    return rows.mapInArrow(run, rows.withColumn("decoded", F.lit(None).cast("string")).schema)
