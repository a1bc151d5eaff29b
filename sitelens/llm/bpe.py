"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The encoding of a text's prefix ends in one certain token, and that token can
only follow certain others.  So text can be encoded left to right: a state holds
the last token that no continuation can change and the bytes after it.  Reading a
byte leads to another state and emits the tokens that have become final, a bounded
number of bytes late.  Transitions are computed when first taken and then kept.

Tokens never span two matches of the split pattern, so the transducer starts anew
at each match, and the tokens of recent matches are remembered.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from sitelens.llm.storage import read

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# White space as Unicode defines it; \s of Python's engines also takes the separators 1C to 1F.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]++|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# States and remembered matches beyond these numbers are forgotten, which bounds memory.  Each task
# has a tokenizer of its own, so nothing stays in a worker process that later tasks reuse.
MAX_STATES = 300_000
MAX_MATCHES = 400_000
# Documents whose ids are handed over at once.
ROWS = 500
DECODE_IDS = 65_536


class Transducer:
    """Encodes the bytes of one match of the split pattern."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.lengths = {i: len(t) for t, i in ranks.items()}
        self.starts = {t[:k] for t in ranks for k in range(1, len(t))}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        # A state: the bytes since the first place where a token can still start, and
        # for each such place its distance from the end and the token before it.
        start = (b"", ((0, -1),))
        self._states = [start]
        self._numbers = {start: 0}
        # Maps 256 * state + byte to the next state and the token that ends there.
        self._steps: dict[int, tuple[int, int, bool]] = {}

    def _merge(self, data: bytes) -> list[bytes]:
        """Merge by rank until no merge applies: what a few bytes encode to."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, last: int, token: int) -> bool:
        """Whether the two tokens stay as they are when written side by side."""
        pair = (last, token)
        if pair not in self._pairs:
            if len(self._pairs) >= MAX_STATES:
                self._pairs.clear()
            parts = [self.tokens[t] for t in pair if t >= 0]
            self._pairs[pair] = self._merge(b"".join(parts)) == parts
        return self._pairs[pair]

    def _step(self, number: int, byte: int) -> tuple[int, int, bool]:
        recent, starts = self._states[number]
        recent += bytes((byte,))
        ending, live = -1, []
        for distance, before in starts:
            part = recent[-distance - 1 :]
            if ending < 0:
                token = self.ranks.get(part)
                if token is not None and self._follows(before, token):
                    ending = token
            if part in self.starts:
                live.append((distance + 1, before))
        settled = not live
        live.append((0, ending))
        state = (recent[len(recent) - live[0][0] :], tuple(live))
        following = self._numbers.get(state)
        if following is None:
            following = self._numbers[state] = len(self._states)
            self._states.append(state)
        self._steps[256 * number + byte] = step = (following, ending, settled)
        return step

    def _settle(self, ending: list[int]) -> list[int]:
        """The tokens that make up the bytes read, from the token that ends at each byte."""
        ids, position = [], len(ending)
        while position:
            ids.append(ending[position - 1])
            position -= self.lengths[ids[-1]]
        ids.reverse()
        return ids

    def encode_stream(self, data: Iterable[int]) -> Iterator[list[int]]:
        """Tokens of a stream of bytes, given out as soon as no later byte can change them."""
        number, ending, known = 0, [], self._steps.get
        for byte in data:
            number, token, settled = known(256 * number + byte) or self._step(number, byte)
            ending.append(token)
            if settled:
                yield self._settle(ending)
                ending.clear()
        yield self._settle(ending)

    def encode(self, data: bytes) -> list[int]:
        if len(self._states) >= MAX_STATES:
            self._forget()
        return [token for part in self.encode_stream(data) for token in part]


class Tokenizer:
    """Encodes texts to token ids and decodes them."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.transducer = Transducer({base64.b64decode(token): int(rank) for token, rank in pairs})
        self._matches: dict[str, bytes] = {}

    def _packed_match(self, match: str) -> bytes:
        if len(self._matches) >= MAX_MATCHES:
            self._matches.clear()
        packed = np.array(self.transducer.encode(match.encode("utf-8")), "<u4").tobytes()
        # Long matches are rare and would make the memory for matches unbounded.
        if len(match) <= 64:
            self._matches[match] = packed
        return packed

    def packed(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        known, make = self._matches.get, self._packed_match
        return b"".join([known(m) or make(m) for m in SPLIT.findall(text)])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), "<u4").tolist()

    def decode_stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of successive chunks of ids.

        A character whose bytes are spread over chunks comes out whole once its last
        byte has arrived; bytes that are no UTF-8 become the replacement character.
        """
        decoder, tokens = codecs.getincrementaldecoder("utf-8")("replace"), self.transducer.tokens
        for ids in chunks:
            yield decoder.decode(b"".join([tokens[i] for i in ids]))
        yield decoder.decode(b"", final=True)

    def decode(self, ids: list[int]) -> str:
        return "".join(self.decode_stream([ids]))


def _round_trip(vocabulary: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Tokenizer(vocabulary.value)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text"):
                packed = bpe.packed(text.as_py() or "")
                ids = np.frombuffer(packed, "<u4").tolist()
                digest = hashlib.sha256()
                for part in bpe.decode_stream(ids[i : i + DECODE_IDS] for i in range(0, len(ids), DECODE_IDS)):
                    digest.update(part.encode("utf-8"))
                counts.append(len(ids))
                encoded.append(hashlib.sha256(packed).hexdigest())
                decoded.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _token_ids(vocabulary: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Tokenizer(vocabulary.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                packed = [bpe.packed(text.as_py() or "") for text in rows.column("text")]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype="i4")
                ids = np.frombuffer(b"".join(packed), "<u4").astype("i8")
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))], names=["doc_id", "ids"])

    return run


def _vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs(doc_id, text)``; a null text has no ids."""
    vocabulary = _vocabulary(docs.sparkSession, rank_file)
    return docs.select("doc_id", "text").mapInArrow(_token_ids(vocabulary), "doc_id long, ids array<long>")


def check_round_trip(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode and decode each text of ``docs(doc_id, text)`` and digest both results.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` per row: SHA-256 over the
    ids as little-endian unsigned 32-bit integers, and over the decoded UTF-8 bytes.
    A null text counts as empty.  ``rank_file`` is the local path of the vocabulary on
    the machine that starts the job; by default it is taken from ``TOKENIZER_DIR``.
    """
    vocabulary = _vocabulary(docs.sparkSession, rank_file)
    return docs.select("doc_id", "text").mapInArrow(
        _round_trip(vocabulary), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of all ``documents``."""
    return check_round_trip(read(spark, base, "documents"))
