"""From raw documents to packed training sequences.

Each stage of ``STAGES`` takes the session, the documents that the stage before
it kept, and the folder of the source tables. All but the last return the
columns ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowflow.llm.jaccard_join import jaccard_components
from rowflow.llm.language_id import UNDETERMINED, identify_language, train_language_model
from rowflow.llm.mixing import mix_sources
from rowflow.llm.packing import pack_documents
from rowflow.llm.storage import in_small_batches, stored
from rowflow.llm.suffix_array_dedup import remove_repeated_strings
from rowflow.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: How far the score of a text must exceed that of texts that resemble no known language.
LANGUAGE_MARGIN = 0.1


def _row_id() -> Column:
    """An id for rows that may lack one or share it with another text."""
    return F.xxhash64("doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts that resemble none of the languages of the corpus.

    Text that resembles none of ``n`` languages scores about ``1 / n``. With
    fewer than two languages there is nothing to tell apart, and all texts with
    letters stay.
    """
    docs = in_small_batches(docs)
    model = train_language_model(docs)
    if len(model.languages) < 2:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 1 / len(model.languages) + LANGUAGE_MARGIN)
    return identify_language(docs, model).filter(known).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and one of equal rows.

    Documents without an id are told apart by their text and yield to those with one.
    """
    numbered = in_small_batches(docs).withColumn("_id", F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 1).bitwiseOR(F.lit(1 << 62))))
    groups = jaccard_components(numbered.select(F.col("_id").alias("doc_id"), "text"))
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_id")).distinct()
    equal = Window.partitionBy("_id", "_text").orderBy("source", "lang")
    kept = numbered.join(first, "_id", "left_semi").withColumn("_text", F.xxhash64("text"))
    return kept.withColumn("_nth", F.row_number().over(equal)).filter("_nth = 1").select(COLUMNS)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that an earlier document has as well; documents of which nothing is left go.

    The document with the smallest id keeps the string, so no text is lost
    altogether. A character that a cut splits is dropped whole.
    """
    cut = remove_repeated_strings(in_small_batches(docs), earlier_only=True, as_text=True)
    return cut.withColumn("text", F.col("kept")).withColumn("n_chars", F.length("text").cast("long")).filter("text != ''").select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the mix."""
    rows = docs.withColumn("_id", _row_id())
    decided = mix_sources(rows.select(F.col("_id").alias("doc_id"), "text", "source"))
    copies = decided.filter("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies"))
    return rows.join(copies, "_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 ids."""
    return pack_documents(in_small_batches(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", drop_repeated_strings),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing what each one keeps."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
