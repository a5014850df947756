"""How the sources of each language differ in the words they use.

Every document becomes an exact sparse count vector. The vectors of a source
are summed to its word counts, counts become smoothed shares, and pairs of
sources are compared by the sum of absolute differences of their shares. All
results are whole numbers, the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowflow.llm.storage import stored
from rowflow.llm.word_hashes import text_bytes
from rowflow.operators.ranking import top_k_per_group

#: Shares are counted in billionths.
ONE = 1_000_000_000
#: Added to the count of every kept term, so that a term a source lacks has a share too.
PRIOR = 5

_MARK = "\0"
_TERMS_PER_BLOCK = 4_096
#: Sums travel once they cover this many entries of vectors, about 50 MB.
_ENTRIES_PER_SUM = 2_000_000
_SOURCES_PER_TILE = 500

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A term is a run of ASCII letters and of characters beyond ASCII, all of whose bytes are above 127.
_IN_TERM = (_LOWER >= 97) & (_LOWER <= 122) | (_LOWER >= 128)


def split_terms(texts: pa.Array) -> pa.ListArray:
    """The terms of every text, with A-Z taken as a-z."""
    data, offsets = text_bytes(texts)
    inside = _IN_TERM[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    letters = _LOWER[data[inside]]
    # Where each term starts among the letters, which stand together without what was between them.
    bounds = np.append(np.cumsum(inside)[first] - 1, len(letters)).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(letters))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, offsets).astype(np.int32)), terms)


def _named_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of every document, each after the name of its language."""
    for batch in batches:
        terms = split_terms(batch.column("text"))
        langs = batch.column("lang").take(pc.list_parent_indices(terms))
        named = pa.ListArray.from_arrays(terms.offsets, pc.binary_join_element_wise(langs, terms.values, _MARK))
        yield pa.record_batch([batch.column("lang"), batch.column("source"), named], ["lang", "source", "words"])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a batch each term occurs, by language."""
    for batch in batches:
        terms, langs = split_terms(batch.column("text")), batch.column("lang").dictionary_encode()
        coded = terms.values.dictionary_encode()
        held = np.sort(pc.list_parent_indices(terms).to_numpy().astype(np.int64) << 32 | coded.indices.to_numpy())
        held = held[np.diff(held, prepend=-1) > 0]
        named, docs = np.unique(langs.indices.to_numpy().astype(np.int64)[held >> 32] << 32 | held & 0xFFFFFFFF, return_counts=True)
        lang, term = langs.dictionary.take(pa.array(named >> 32)), coded.dictionary.take(pa.array(named & 0xFFFFFFFF))
        yield pa.record_batch([pc.binary_join_element_wise(lang, term, _MARK), pa.array(docs, pa.int64())], ["word", "docs"])


def document_vectors(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Count vectors of ``lang, source, text`` and their vocabulary ``index, lang, term``.

    A language keeps the terms that at least ``min_docs`` of its documents hold.
    Terms are counted under the name of their language, so one fit serves all
    languages. The vectorizer is fitted to the kept terms alone, as most terms
    are rare. The vocabulary passes through the driver, as in every count
    vectorizer.
    """
    found = docs.select("lang", "text").mapInArrow(_document_frequencies, "word string, docs long")
    often = found.groupBy("word").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    vectorizer = CountVectorizer(inputCol="words", outputCol="vector", vocabSize=2**31 - 1)
    model = vectorizer.fit(often.select(F.array("word").alias("words")))
    names = [word.rpartition(_MARK) for word in model.vocabulary]
    kept = pa.table({
        "index": pa.array(range(len(names)), pa.int32()),
        "lang": pa.array([lang for lang, _, _ in names], pa.string()), "term": pa.array([term for _, _, term in names], pa.string()),
    })
    vocabulary = stored(docs.sparkSession.createDataFrame(kept), "vocabulary")
    words = docs.select("lang", "source", "text").mapInArrow(_named_terms, "lang string, source string, words array<string>")
    return model.transform(words).select("lang", "source", "vector"), vocabulary


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the vectors of every language and source over many documents, one row for each block of terms."""
    waiting, entries = [], 0
    for batch in batches:
        waiting.append(batch)
        entries += len(batch) + len(batch.column("vector").field("indices").flatten())
        if entries >= _ENTRIES_PER_SUM:
            yield _block_sums(pa.Table.from_batches(waiting))
            waiting, entries = [], 0
    if waiting:
        yield _block_sums(pa.Table.from_batches(waiting))


def _block_sums(table: pa.Table) -> pa.RecordBatch:
    langs, sources = (table[name].combine_chunks().dictionary_encode() for name in ("lang", "source"))
    vectors = table["vector"].combine_chunks()
    indices, counts = vectors.field("indices"), vectors.field("values")
    pairs = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    pairs, group = np.unique(pairs, return_inverse=True)
    # One number for language, source and term, so that adding up compares numbers instead of names.
    key = group[pc.list_parent_indices(indices).to_numpy()] << 32 | indices.flatten().to_numpy()
    added = pa.table({"key": key, "n": counts.flatten()}).group_by("key", use_threads=False).aggregate([("n", "sum")]).sort_by("key")
    key, n = added["key"].to_numpy(), pc.cast(added["n_sum"], pa.int64()).combine_chunks()
    first = np.flatnonzero(np.diff(key // _TERMS_PER_BLOCK, prepend=-1))
    offsets = pa.array(np.append(first, len(key)).astype(np.int32))
    lang, source = np.divmod(pairs[key[first] >> 32], len(sources.dictionary))
    index = (key & 0xFFFFFFFF).astype(np.int32)
    return pa.record_batch({
        "lang": langs.dictionary.take(pa.array(lang)), "source": sources.dictionary.take(pa.array(source)),
        "block": pa.array(index[first] // _TERMS_PER_BLOCK, pa.int32()),
        "indices": pa.ListArray.from_arrays(offsets, pa.array(index)), "counts": pa.ListArray.from_arrays(offsets, n),
    })


def _whole_sums(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all partial sums of one source over one block of terms."""
    lang, source, block = (k.as_py() for k in key)
    total, start = np.zeros(_TERMS_PER_BLOCK, np.int64), block * _TERMS_PER_BLOCK
    for batch in batches:
        np.add.at(total, batch.column("indices").flatten().to_numpy() - start, batch.column("counts").flatten().to_numpy())
    seen = np.flatnonzero(total)
    names = [pa.repeat(pa.scalar(name, pa.string()), len(seen)) for name in (lang, source)]
    yield pa.record_batch([*names, pa.array((seen + start).astype(np.int32)), pa.array(total[seen])], ["lang", "source", "index", "n"])


def summed_vectors(vectors: DataFrame) -> DataFrame:
    """The sum of the vectors of every language and source, as rows ``lang, source, index, n`` for all n > 0.

    Vectors are added up where they are made, and their sums travel in blocks of terms.
    """
    partial = vectors.mapInArrow(_partial_sums, "lang string, source string, block int, indices array<int>, counts array<long>")
    return partial.groupBy("lang", "source", "block").applyInArrow(_whole_sums, "lang string, source string, index int, n long")


def _share(count: Column | str) -> Column:
    """The share of a term among all kept terms, in billionths and at least 1; ``size`` counts them with their priors."""
    count = F.col(count) if isinstance(count, str) else count
    scaled = (count + PRIOR).cast("decimal(19,0)") * F.lit(ONE).cast("decimal(10,0)")
    # The quotient of whole numbers, rounded down without going through floating point.
    return F.lit(1) + F.call_function("div", scaled, F.col("size").cast("decimal(19,0)"))


def _pair_sums(key: tuple, table: pa.Table) -> pa.Table:
    """Sums of absolute share differences over one block of terms, for all pairs of two tiles of sources."""
    lang, _, left, right = (k.as_py() for k in key)
    base = table.filter(pc.is_null(table["index"]))
    names = base["source"].combine_chunks()
    filled = table.filter(pc.is_valid(table["index"]))
    seen, column = np.unique(filled["index"].to_numpy(), return_inverse=True)
    shares = np.repeat(base["share"].to_numpy()[:, None], len(seen), axis=1)
    shares[pc.index_in(filled["source"].combine_chunks(), names).to_numpy(), column] = filled["share"].to_numpy()
    unseen, lacking = base["terms"][0].as_py() - len(seen), base["share"].to_numpy()
    tiles = base["tile"].to_numpy()
    first, second, total = [], [], []
    for i in np.flatnonzero(tiles == left):
        others = np.flatnonzero(tiles == right) if left != right else np.arange(i + 1, len(names))
        first.append(np.full(len(others), i))
        second.append(others)
        total.append(np.abs(shares[others] - shares[i]).sum(axis=1) + unseen * np.abs(lacking[others] - lacking[i]))
    first, second = (names.take(pa.array(np.concatenate(side).astype("int64"))) for side in (first, second))
    return pa.table({"lang": pa.array([lang] * len(first), pa.string()), "source": first, "item": second, "value": np.concatenate(total).astype("int64")})


def _pairs(shares: DataFrame, groups: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every pair of sources of a language, in both directions."""
    block = F.floor(F.col("index") / _TERMS_PER_BLOCK).cast("int").alias("block")
    blocks = vocabulary.groupBy("lang", block).agg(F.count(F.lit(1)).alias("terms"))
    # A block without terms gives every pair a value, also where no term is kept.
    blocks = blocks.unionByName(groups.select("lang", F.lit(-1).alias("block"), F.lit(0).cast("long").alias("terms")).distinct())
    lacking = F.when(F.col("size") > 0, _share(F.lit(0).cast("long"))).otherwise(0).cast("long").alias("share")
    base = groups.join(blocks, "lang").select("lang", "block", "source", "tile", "tiles", F.lit(None).cast("int").alias("index"), lacking, "terms")
    filled = shares.select("lang", block, "source", "tile", "tiles", "index", "share", F.lit(None).cast("long").alias("terms"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    dealt = base.unionByName(filled).select("*", other).withColumns({"left": F.least("tile", "other"), "right": F.greatest("tile", "other")})
    summed = dealt.groupBy("lang", "block", "left", "right").applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    summed = summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ways = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return summed.select("lang", ways, "value")


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language: ``lang, source, part, item, value, rank``.

    With shares in billionths, part ``pair`` gives the summed difference to every
    other source of the language, and part ``term`` the ``top_terms`` terms that
    the source uses most above the language as a whole. Ranks run from the
    largest value, ties by ``item``.

    Nulls in ``lang``, ``source`` and ``text`` count as empty texts, so such rows
    form groups of their own. A source whose documents hold no kept term takes
    part with priors alone. A language without kept terms has pairs of value 0
    and no terms. Repeated rows count each time; other columns are ignored. The
    work on pairs is split by blocks of terms and tiles of sources, so no task
    holds more than 1,000 sources by 4,096 terms.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vectors, vocabulary = document_vectors(texts, min_docs)
    groups = texts.select("lang", "source").distinct()
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = groups.withColumn("tile", F.floor(number / _SOURCES_PER_TILE).cast("int"))
    groups = groups.withColumn("tiles", F.max("tile").over(Window.partitionBy("lang")) + 1)
    counts = stored(summed_vectors(vectors), "source-words")
    kept = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    size = (F.coalesce("n", F.lit(0)) + PRIOR * F.coalesce("kept", F.lit(0))).alias("size")
    groups = groups.join(kept, "lang", "left").join(totals, ["lang", "source"], "left").select("lang", "source", "tile", "tiles", size)
    groups = stored(groups, "source-sizes")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n"))

    whole = totals.groupBy("lang").agg(F.sum("n").alias("n")).join(kept, "lang").select("lang", size)
    usual = counts.groupBy("lang", "index").agg(F.sum("n").alias("n")).join(whole, "lang").select("index", _share("n").alias("usual"))
    above = shares.select("lang", "source", "index", "share").join(usual, "index").where("share > usual").join(vocabulary.drop("lang"), "index")
    above = above.select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    terms = top_k_per_group(above, ["lang", "source"], [F.col("value").desc(), F.col("item")], top_terms)
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = _pairs(shares, groups, vocabulary).withColumn("rank", F.row_number().over(order))
    both = pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", "rank")


AUDIT_SOURCES_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, unnest(list_prepend('', regexp_extract_all(
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'))) AS term
  FROM documents
), kept AS (SELECT lang, term FROM d WHERE term <> '' GROUP BY ALL HAVING count(DISTINCT id) >= 30
), groups AS (SELECT DISTINCT lang, source FROM d UNION ALL SELECT DISTINCT lang, NULL FROM d
), counts AS (
  SELECT g.lang, g.source, k.term, count(d.term) AS n FROM groups g JOIN kept k USING (lang)
  LEFT JOIN d ON d.lang = g.lang AND d.term = k.term AND d.source = coalesce(g.source, d.source) GROUP BY ALL
), p AS (
  SELECT *, 1 + (1000000000 * (n + 5)::HUGEINT) // (sum(n) OVER w + 5 * count(*) OVER w)::HUGEINT AS p FROM counts WINDOW w AS (PARTITION BY lang, source)
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN p x ON x.lang = a.lang AND x.source = a.source LEFT JOIN p y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL SELECT x.lang, x.source, 'term', x.term, x.p - y.p FROM p x JOIN p y ON y.lang = x.lang AND y.term = x.term AND y.source IS NULL
  WHERE x.source IS NOT NULL AND x.n > 0 AND x.p > y.p
)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
