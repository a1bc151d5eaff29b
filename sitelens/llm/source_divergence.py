"""How much the vocabulary of each source differs from the others of its language.

The texts are factorized into chunks, the runs between white space.  Few chunks make up most of
a corpus, so each task counts the chunks of its documents first, and each distinct chunk is split
into terms only once.  The terms are then joined back to the counts.

A term belongs to a language's vocabulary if enough of its documents have it.  Documents with a
chunk can be added up over tasks, but one document may have a term in several chunks.  The counts
per chunk bound the term's number from both sides; the rare terms in between are settled by their
documents, which are known as long as they are few.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.storage import Scratch, read

# Terms of fewer documents are left out.  The first and last document of a chunk settle up to 3.
MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
# Bytes of text whose chunks are counted at once.
BLOCK = 32_000_000
# Cells of the table of shares that are compared at once.
_CELLS = 2_000_000


class Sources(NamedTuple):
    """The sources of one language; numbers of all languages' sources follow each other."""

    number: int
    first: int
    names: list[str]


# --- Chunks and terms


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts."""
    change = np.zeros(len(columns[0]), bool)
    change[:1] = True
    for column in columns:
        change[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(change)


def _counted(table: pa.Table, langs: dict[str, Sources]) -> pa.RecordBatch:
    """Chunks of a block of documents: occurrences, and documents that have them, by source."""
    source_of = {(lang, name): s.first + i for lang, s in langs.items() for i, name in enumerate(s.names)}
    lang_of = np.array([s.number for s in langs.values() for _ in s.names], "i4")
    lang, source, doc, text = (table.column(c).combine_chunks() for c in ("lang", "source", "doc", "text"))
    source = np.array([source_of[key] for key in zip(lang.to_pylist(), source.to_pylist())], "i4")
    # Documents are numbered by source, so sorting by chunk and document also groups the sources.
    order = np.argsort(source, kind="stable")
    rank = np.empty(len(order), "i8")
    rank[order] = np.arange(len(order))
    source, doc = source[order], doc.to_numpy()[order]
    found = pc.ascii_split_whitespace(text)
    chunks = found.flatten().dictionary_encode()
    keys = chunks.indices.to_numpy().astype("i8") << 32
    keys |= np.repeat(rank, np.diff(found.offsets.to_numpy()))
    keys.sort()
    at = _starts(keys)
    n, chunk, at_doc = np.diff(at, append=len(keys)), keys[at] >> 32, keys[at] & 0xFFFFFFFF
    by_source = _starts(chunk, source[at_doc])
    if len(by_source):
        n = np.add.reduceat(n, by_source)
    n_docs = np.diff(by_source, append=len(chunk))
    first, last = doc[at_doc[by_source]], doc[at_doc[by_source + n_docs - 1]]
    chunk, source = chunk[by_source], source[at_doc[by_source]]
    by_lang = _starts(chunk, lang_of[source])
    counts = pa.StructArray.from_arrays(
        [pa.array(source), pa.array(n), pa.array(n_docs), pa.array(first), pa.array(last)],
        names=["source", "n", "n_docs", "first_doc", "last_doc"])
    out = pa.RecordBatch.from_arrays(
        [chunks.dictionary.take(pa.array(chunk[by_lang])), pa.array(lang_of[source[by_lang]]),
         pa.ListArray.from_arrays(pa.array(np.append(by_lang, len(chunk)), pa.int32()), counts)],
        names=["chunk", "lang", "counts"])
    return out.filter(pc.not_equal(out.column("chunk"), ""))


_COUNTS = "chunk string, lang int, counts array<struct<source:int,n:long,n_docs:long,first_doc:long,last_doc:long>>"


def _count_chunks(langs: Broadcast, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= block:
                yield _counted(pa.Table.from_batches(waiting), langs.value)
                waiting, size = [], 0
        if waiting:
            yield _counted(pa.Table.from_batches(waiting), langs.value)

    return run


def vocabulary(docs: DataFrame, langs: Broadcast, scratch: Scratch) -> DataFrame:
    """``lang, term, n, sources`` for each term in enough documents of a language.

    ``docs`` has ``lang, source, text`` without nulls; languages and sources are given by number.
    ``sources`` lists each source that has the term, with its occurrences; ``n`` is their sum.
    """
    counted = docs.select(F.monotonically_increasing_id().alias("doc"), "lang", "source", "text")
    # All that follows about a chunk happens where its rows meet.
    chunks = scratch.save(
        counted.mapInArrow(_count_chunks(langs, BLOCK), _COUNTS).repartition("chunk")
        .select("chunk", "lang", F.inline("counts")).groupBy("chunk", "lang", "source")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc")),
        "chunks",
    )
    # A term is a run of ASCII letters and of characters beyond ASCII.
    small = F.translate("chunk", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = chunks.select("chunk").distinct().select(
        "chunk", F.regexp_extract_all(small, F.lit(r"[^\x00-\x60\x7B-\x7F]+"), F.lit(0)).alias("terms"))
    found = scratch.save(
        chunks.join(terms.where(F.size("terms") > 0), "chunk").select(F.explode("terms").alias("term"), *chunks.columns[1:]), "terms")
    scratch.drop(chunks)
    by_source = found.groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.max("n_docs").alias("least"), F.sum("n_docs").alias("most"))
    by_term = scratch.save(
        by_source.groupBy("lang", "term").agg(
            F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"),
            F.sum("least").alias("least"), F.sum("most").alias("most"))
        .where(F.col("most") >= MIN_DOCUMENTS),
        "candidates",
    )
    unsure = by_term.where(F.col("least") < MIN_DOCUMENTS)
    # Chunks of these terms have one or two documents per source each: the first and the last.
    settled = (
        found.join(unsure.select("lang", "term"), ["lang", "term"], "left_semi")
        .select("lang", "term", F.explode(F.array("first_doc", "last_doc")).alias("doc")).distinct()
        .groupBy("lang", "term").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") >= MIN_DOCUMENTS)
    )
    return by_term.where(F.col("least") >= MIN_DOCUMENTS).unionByName(
        unsure.join(settled.select("lang", "term"), ["lang", "term"], "left_semi")).drop("least", "most")


# --- Shares and divergences


def _share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * n / total) for n <= total, by long division, which cannot overflow."""
    whole, rest = np.divmod(n, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _rows(out: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*out)) or [()] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, [pa.string()] * 4 + [pa.int64()])],
        names=["lang", "source", "part", "item", "value"])


def _compare(langs: Broadcast):
    """Divergence of each source from each other one, summed over a task's terms, and of each term.

    ``langs`` has per language its name, its sources, their occurrences and the number of terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {number: np.zeros((len(s.names), len(s.names)), "i8") for number, (_, s, _, _) in langs.value.items()}
        for batch in batches:
            found = batch.column("sources")
            row_of = np.repeat(np.arange(len(batch)), np.diff(found.offsets.to_numpy()))
            source, count = (c.to_numpy() for c in found.flatten().flatten())
            row_lang, in_lang = batch.column("lang").to_numpy(), batch.column("n").to_numpy()
            for number in np.unique(row_lang):
                lang, sources, totals, n_terms = langs.value[number]
                names, out = sources.names, []
                mine = np.flatnonzero(row_lang == number)
                for part in np.array_split(mine, 1 + len(mine) * len(names) // _CELLS):
                    here = np.isin(row_of, part)
                    n = np.zeros((len(part), len(names)), "i8")
                    n[np.searchsorted(part, row_of[here]), source[here] - sources.first] = count[here]
                    p = _share(n + 1, totals + n_terms)
                    q = _share(in_lang[part] + 1, totals.sum() + n_terms)[:, None]
                    for k in range(len(names)):
                        sums[number][k] += _divergence(p[:, k : k + 1], p).sum(axis=0)
                    value, terms = _divergence(p, q), batch.column("term").take(pa.array(part)).to_pylist()
                    row, k = np.nonzero((n > 0) & (p > q))
                    out += [(lang, names[b], "term", terms[a], v) for a, b, v in zip(row, k, value[row, k].tolist())]
                yield _rows(out)
        for number, total in sums.items():
            lang, (_, _, names), _, _ = langs.value[number]
            yield _rows([(lang, a, "pair", b, int(total[i, k]))
                         for i, a in enumerate(names) for k, b in enumerate(names) if i != k])

    return run


def divergence(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language in ``docs(lang, source, text)``.

    Nulls count as empty strings, and each row as one document, repeated ones too.  Terms of fewer
    than ``MIN_DOCUMENTS`` documents of a language are left out.  With add-one smoothing over the
    rest every term has a share p in each source and in the whole language, in billionths; the
    divergence of p from q is (p - q)² / q, rounded down.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair``, ``item`` is each other
    source of the language and ``value`` the divergence from it over the whole vocabulary.  In part
    ``term``, ``item`` is one of the ``top`` terms that the source uses more than the language does.
    Sources without terms are compared like any other; an empty table gives an empty result.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # The result lists all pairs of a language's sources, so the sources themselves are few.
    names = defaultdict(list)
    for row in docs.select("lang", "source").distinct().collect():
        names[row.lang].append(row.source)
    langs, first = {}, 0
    for lang, found in names.items():
        langs[lang] = Sources(len(langs), first, found)
        first += len(found)
    kept = scratch.save(vocabulary(docs, spark.sparkContext.broadcast(langs), scratch), "vocabulary")
    by_source = kept.select(F.inline("sources")).groupBy("source").agg(F.sum("n").alias("n"))
    occurrences = {r.source: r.n for r in by_source.collect()}
    n_terms = {r.lang: r.n for r in kept.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    sized = {s.number: (lang, s, np.array([occurrences.get(s.first + i, 0) for i in range(len(s.names))], "i8"),
                        n_terms.get(s.number, 0)) for lang, s in langs.items()}
    schema = "lang string, source string, part string, item string, value long"
    compared = scratch.save(kept.mapInArrow(_compare(spark.sparkContext.broadcast(sized)), schema), "compared")
    # Without any vocabulary there may be no task that lists the pairs.
    no_terms = [(lang, a, "pair", b, 0) for lang, s in langs.items() for a in s.names for b in s.names if a != b]
    pairs = compared.where("part = 'pair'").union(spark.createDataFrame(no_terms, schema))
    pairs = pairs.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(compared.where("part = 'term'").select("*", rank).where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Divergence of the sources of all ``documents``."""
    return divergence(read(spark, base, "documents"))
