"""Text operators as stages of a cleaning run over a table of documents.

Each stage takes a session, documents and the folder of source tables. Documents
have the columns doc_id, text, lang, source and n_chars; other columns pass
through as they are. A stage that changes a text updates its ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.bpe import default_vocabulary, encode_texts
from martlens.llm.decontamination import remove_benchmark_passages
from martlens.llm.jobs import TOXIC_FROM, held_out
from martlens.llm.near_copies import link_near_copies
from martlens.llm.substring_dedup import remove_repeated_passages
from martlens.llm.tables import read_table
from martlens.llm.toxicity import learn_toxicity, score_toxicity
from martlens.session import configure


def _with_text(cleaned: DataFrame, docs: DataFrame, changed: str) -> DataFrame:
    """The columns of ``docs`` with the cleaned text where ``changed`` holds."""
    columns = {"text": F.col("text"), "n_chars": F.when(F.expr(changed), F.length("text").cast("long")).otherwise(F.col("rest.n_chars"))}
    return cleaned.select(*(columns.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the limit."""
    configure(spark)
    model = learn_toxicity(docs.where(~held_out()), read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).select("rest.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, and every document without any.

    Of rows that share id and text, as in a file that was loaded twice, one stays too.
    """
    configure(spark)
    linked = link_near_copies(docs).where("n_grams > 0").groupBy("id", "text_hash").agg(F.first("kept").alias("kept"), F.count("*").alias("copies"))
    marked = linked.where("not kept or copies > 1").checkpoint()
    repeated = marked.where("kept")
    same = lambda found: docs["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    alone = docs.join(marked, same(marked), "left_anti")
    if repeated.isEmpty():
        return alone
    return alone.union(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 20 words that occur earlier; line breaks and indentation around them stay."""
    configure(spark)
    return _with_text(remove_repeated_passages(docs).withColumn("text", F.col("cut_text")), docs, "n_removed > 0")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of ten words that the benchmark holds."""
    configure(spark)
    return _with_text(remove_benchmark_passages(docs, read_table(spark, folder, "benchmark")), docs, "n_hit > 0")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with token ids in place of their text; ``ids`` and ``n_tokens`` replace columns of those names."""
    configure(spark)
    kept = [F.col(f"rest.`{c}`") for c in docs.columns if c.lower() not in ("text", "ids", "n_tokens")]
    return encode_texts(docs, default_vocabulary()).select(*kept, "ids", F.size("ids").alias("n_tokens"))
