"""Secrets in text: known shapes, and strings that do not compress.

Patterns find assignments of credentials, access keys and long hexadecimal runs.
Other secrets are found by novelty.  A candidate is a long unbroken string shortly
after a word such as "key" or "login".  It is compressed with zstandard behind its
surrounding text, with a dictionary of the corpus's common words and usual
identifiers.  The bytes that it adds, per character, measure how new it is: names and
paths repeat known parts, random keys do not.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.storage import read
from sitelens.llm.words import document_frequencies

KINDS = ("assign", "access", "hex")
CONTEXT_CHARS = 200
SENSITIVE_CHARS = 60
# Added bytes per character from which a candidate is reported.
NOVELTY = 0.6
# Words of the corpus in the dictionary: its size is fixed, the counts cover all texts.
DICTIONARY_WORDS = 4_000

_ASSIGN = re.compile(
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}+")
# Small letters, or one capital before them, make a long word; random letters mix both.
_LONG_WORD = re.compile(r"[A-Za-z][a-z]+")
_SENSITIVE = re.compile(
    r"(?<![a-z])(?:secret|token|passw(?:or)?d|pwd|(?:api|access|private|secret)[ _-]?key|key|credentials?|auth"
    r"|authorization|bearer|signature|login)(?![a-z])", re.IGNORECASE)

# Names that code and configuration use everywhere.
IDENTIFIERS = (
    "access_key secret_key private_key public_key api_key client_id client_secret password username "
    "authorization bearer credentials signature session_id request_id user_agent content_type "
    "application_name configuration environment production development connection_string database_url "
    "localhost http:// https:// www. .com .org .json .yaml .html index.html /usr/local/bin /home/user "
    "getElementById addEventListener toString valueOf NullPointerException IllegalArgumentException "
    "import from return function class const public static void string int long double boolean true false null"
)

Span = tuple[str, int, int]


def find_known_shapes(text: str) -> list[Span]:
    """``(kind, start, end)`` of each secret of a known shape, by start and then by kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


class NoveltyScanner:
    """Finds strings in a sensitive context that a primed compressor cannot shorten."""

    def __init__(self, dictionary: bytes):
        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)

    def novelty(self, candidate: str, before: str, after: str) -> float:
        """Compressed bytes that ``candidate`` adds to its surroundings, per character."""
        around = (after + before).encode("utf-8", "replace")
        added = len(self._compressor.compress(around + candidate.encode())) - len(self._compressor.compress(around))
        return added / len(candidate)

    def find(self, text: str, known: list[Span]) -> list[Span]:
        """Novel strings that overlap none of the ``known`` spans."""
        spans = []
        for m in _CANDIDATE.finditer(text):
            start, end = m.span()
            if _LONG_WORD.fullmatch(m.group()) or any(s < end and start < e for _, s, e in known):
                continue
            if not _SENSITIVE.search(text, max(0, start - SENSITIVE_CHARS), start):
                continue
            before, after = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
            if self.novelty(m.group(), before, after) >= NOVELTY:
                spans.append(("novel", start, end))
        return spans


def _join(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _scan(dictionary: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoveltyScanner(dictionary.value)
        for batch in batches:
            counts: list[list[int]] = [[], [], []]
            digests, spans = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                known = find_known_shapes(text)
                for kind, column in zip(KINDS, counts):
                    column.append(sum(k == kind for k, _, _ in known))
                digests.append(hashlib.sha256(_join(known).encode()).hexdigest())
                order = (*KINDS, "novel")
                found = sorted(known + scanner.find(text, known), key=lambda s: (s[1], order.index(s[0])))
                spans.append(_join(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in counts], pa.array(digests, pa.string()),
                 pa.array(spans, pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return run


def build_dictionary(docs: DataFrame) -> bytes:
    """Common words of the corpus, the most common last, after the usual identifiers."""
    common = document_frequencies(docs).orderBy(F.desc("n_docs"), "word").limit(DICTIONARY_WORDS).collect()
    return " ".join([IDENTIFIERS, *[row.word for row in reversed(common)]]).encode("utf-8", "replace")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each text of ``docs(doc_id, text)``; a null text is an empty one.

    Returns per row ``doc_id``; ``n_assign, n_access, n_hex``; ``base_sha256``, a digest
    of the spans of known shapes; and ``spans``, all spans as comma-joined
    ``kind:start:end`` in code points, by start, with novel strings as ``novel``.
    """
    dictionary = docs.sparkSession.sparkContext.broadcast(build_dictionary(docs))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan(dictionary),
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return find_secrets(read(spark, base, "documents"))
