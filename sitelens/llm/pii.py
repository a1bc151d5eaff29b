"""Personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Each value
found is a protected entity.  A word written near an entity tells something about it:
with IC(e) = -log P(e) as the information in the entity and PMI(w; e) as what the word
says about it, the word discloses the share PMI / IC.  Both are estimated from
document counts over the whole corpus.  A word that occurs almost only next to one
entity (a name, a customer number) discloses nearly all of it, and is marked wherever
it stands, in texts without the entity too.

Evidence counts only if the word meets the entity in several different contexts,
so copies of one text prove nothing.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.storage import Scratch, read
from sitelens.llm.words import WORD, document_frequencies

KINDS = ("email", "ip", "card", "phone")
# Words on each side of an entity that are tested, and the characters searched for them.
WINDOW_WORDS, WINDOW_CHARS = 8, 120
MIN_CONTEXTS = 3
# Share of an entity's information from which a word is generalised, or removed.
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95

# Size of the filter that finds candidates for disclosing words in a text.
FILTER_BITS = 1 << 20

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @ signs so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def find_identifiers(text: str) -> list[Span]:
    """``(kind, start, end)`` of each identifier, by kind and then by start."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = "".join(_DIGITS.findall(m.group())) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGITS.findall(m.group())) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _entity(kind: str, value: str) -> str:
    """One name for all ways to write the same value."""
    value = value.lower() if kind in ("email", "ip") else "".join(_DIGITS.findall(value))
    return f"{kind}:{value}"


def _nearby(text: str, spans: list[Span]) -> list[dict]:
    """Each word near an entity once, with a digest of the first context."""
    taken = sorted((start, end) for _, start, end in spans)
    found: dict[tuple[str, str], str] = {}
    for kind, start, end in spans:
        low = max(0, start - WINDOW_CHARS)
        before = [m for m in WORD.finditer(text, low, start) if m.start() > low or not low][-WINDOW_WORDS:]
        after = list(WORD.finditer(text, end, end + WINDOW_CHARS))[:WINDOW_WORDS]
        if after and after[-1].end() == end + WINDOW_CHARS:
            after.pop()
        near = [m for m in before + after if not any(s < m.end() and m.start() < e for s, e in taken)]
        context = hashlib.blake2b(" ".join(m.group().lower() for m in near).encode(), digest_size=8).hexdigest()
        entity = _entity(kind, text[start:end])
        for m in near:
            found.setdefault((entity, m.group().lower()), context)
    return [{"entity": e, "word": w, "context": context} for (e, w), context in found.items()]


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


_NEARBY = "array<struct<entity: string, word: string, context: string>>"
_ARROW_NEARBY = pa.list_(pa.struct([("entity", pa.string()), ("word", pa.string()), ("context", pa.string())]))
_ARROW_PLACES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _text_key(text: str) -> str | None:
    return hashlib.md5(text.encode("utf-8", "surrogatepass")).hexdigest() if text else None


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, base, entities, nearby = [], [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            spans = find_identifiers(text)
            base.append(join_spans(spans))
            keys.append(_text_key(text))
            entities.append(sorted({_entity(k, text[s:e]) for k, s, e in spans}))
            nearby.append(_nearby(text, spans) if spans else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(keys, pa.string()), pa.array(base, pa.string()),
             pa.array(entities, pa.list_(pa.string())), pa.array(nearby, _ARROW_NEARBY)],
            names=["doc_id", "text_key", "base", "entities", "nearby"])


def _word_filter(words: DataFrame) -> bytes:
    """A bit for each hash of ``words(word)``: a table of fixed size that rules out most other words."""
    place = F.crc32(F.col("word").cast("binary")).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = words.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = {row.part: bytes(row.bits) for row in parts}
    size = len(next(iter(bits.values()), b"")) or FILTER_BITS // 8
    return b"".join(bits.get(part + 1, bytes(size)) for part in range(FILTER_BITS // 8 // size))


def _find_words(bits: Broadcast):
    """Places of the words that pass the filter, outside identifiers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bits.value
        for batch in batches:
            keys, words, places = [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                wanted = set()
                for word in set(WORD.findall(text)):
                    at = zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) & (FILTER_BITS - 1)
                    if table[at >> 3] >> (at & 7) & 1:
                        wanted.add(word)
                if not wanted:
                    continue
                taken = sorted((start, end) for _, start, end in find_identifiers(text))
                free, next_taken = {}, 0
                for m in WORD.finditer(text):
                    while next_taken < len(taken) and taken[next_taken][1] <= m.start():
                        next_taken += 1
                    if m.group() in wanted and not (next_taken < len(taken) and taken[next_taken][0] < m.end()):
                        free.setdefault(m.group().lower(), []).append({"start": m.start(), "end": m.end()})
                keys += [_text_key(text)] * len(free)
                words += free.keys()
                places += free.values()
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(words, pa.string()), pa.array(places, _ARROW_PLACES)],
                names=["text_key", "word", "places"])

    return run


def _disclosing(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``entity, word, disclosure`` of the words that give an entity away."""
    n = max(2, found.count())
    pairs = (
        found.select(F.explode("nearby").alias("p")).groupBy("p.entity", "p.word", "p.context").agg(F.count("*").alias("n"))
        .groupBy("entity", "word").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
        .where(F.col("contexts") >= MIN_CONTEXTS)
    )
    entities = found.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    information = F.log(F.lit(n) / F.col("n_entity"))
    pmi = F.log(F.col("together") * n / (F.col("n_docs") * F.col("n_entity")))
    return (
        pairs.join(document_frequencies(docs), "word").join(entities, "entity").where(F.col("n_entity") < n)
        .select("entity", "word", (pmi / information).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE_FROM)
    )


def find_disclosures(docs: DataFrame) -> DataFrame:
    """Identifiers and disclosing words in each text of ``docs(doc_id, text)``.

    Returns one row per input row: ``doc_id``; ``text_key``, the MD5 of the text or
    null if it is empty; ``base``, the identifiers as comma-joined
    ``kind:start:end`` in code points; and ``terms``, the disclosing words as an array
    of ``start, end, disclosure``.  A null text is an empty one.
    """
    scratch = Scratch(docs.sparkSession, "pii")
    found = scratch.save(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _scan, f"doc_id long, text_key string, base string, entities array<string>, nearby {_NEARBY}"),
        "identifiers",
    )
    disclosing = scratch.save(
        _disclosing(found, docs).groupBy("word").agg(F.max("disclosure").alias("disclosure")), "disclosing")
    bits = docs.sparkSession.sparkContext.broadcast(_word_filter(disclosing))
    # Copies of a text get the same words, so each distinct text is looked up once.
    terms = (
        docs.select("text").mapInArrow(
            _find_words(bits), "text_key string, word string, places array<struct<start: int, end: int>>")
        .join(disclosing, "word").groupBy("text_key", "word")
        .agg(F.first("places").alias("places"), F.first("disclosure").alias("disclosure"))
        .select("text_key", "disclosure", F.explode("places").alias("at"))
        .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("at.start", "at.end", "disclosure"))).alias("terms"))
    )
    return found.select("doc_id", "text_key", "base").join(scratch.save(terms, "terms"), "text_key", "left")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers and disclosing words replaced in ``text``.

    Identifiers become their kind in brackets.  A word that gives away at least
    ``REMOVE_FROM`` of an entity is removed; others become ``[NUMBER]`` or ``[TERM]``.
    Other columns stay as they are.
    """
    spans = find_disclosures(docs).where("text_key is not null and (base != '' or terms is not null)").groupBy("text_key").agg(
        F.first("base").alias("base"), F.first("terms").alias("terms"))

    @F.udf("string")
    def rewrite(text, base, terms):
        if text is None or not (base or terms):
            return text
        known = [part.split(":") for part in base.split(",")] if base else []
        cuts = [(int(s), int(e), f"[{k.upper()}]") for k, s, e in known]
        for t in terms or []:
            general = "[NUMBER]" if text[t.start : t.end].isdigit() else "[TERM]"
            cuts.append((t.start, t.end, "" if t.disclosure >= REMOVE_FROM else general))
        parts, done = [], 0
        for start, end, label in sorted(cuts):
            if end > done:
                parts += [text[done : max(done, start)], label if start >= done else ""]
                done = end
        return "".join(parts) + text[done:]

    whole = docs.select(F.struct("*").alias("doc"), F.md5("text").alias("text_key")).join(spans, "text_key", "left")
    return whole.select(F.col("doc").withField("text", rewrite("doc.text", "base", "terms")).alias("doc")).select("doc.*")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts, digest and spans of personal data in all ``documents``."""
    found = find_disclosures(read(spark, base, "documents"))
    terms = F.array_join(F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(F.split("base", ","), lambda span: span.startswith(f"{kind}:"))).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2("base", 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif(terms, F.lit(""))).alias("spans"),
    )
