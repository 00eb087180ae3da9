"""Each text operator applied to the tables of one folder.

The functions take a session and a folder of Parquet tables, run an operator
with its production settings over the whole table, and return one row per
input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.bpe import decode_ids, default_vocabulary, encode_texts
from martlens.llm.decontamination import remove_benchmark_passages
from martlens.llm.language_id import identify_language, learn_languages
from martlens.llm.merkle import fold_proof, proof_nodes, prove_records, record_digest
from martlens.llm.near_copies import link_near_copies
from martlens.llm.near_vectors import link_near_vectors
from martlens.llm.quality import learn_quality, score_quality
from martlens.llm.sharding import assign_shards, rendezvous_shard
from martlens.llm.substring_dedup import remove_repeated_passages
from martlens.llm.suffix_dedup import remove_repeated_bytes
from martlens.llm.tables import read_table
from martlens.llm.toxicity import learn_toxicity, score_toxicity
from martlens.llm.url_filter import judge_urls
from martlens.llm.vector_codes import codebook_text, encode_vectors, train_codebooks

#: Documents with at least this toxicity are rejected.
TOXIC_FROM = 0.3
#: Documents with at least this quality count as good.
GOOD_FROM = 0.7
#: Groups of rows that a total is joined to are cut into this many pieces.
PIECES = 16
#: Sites that pages may not, or may, come from; the longest rule that fits a page decides.
BLOCKED_SITES = ["net/", "example.com/de/"]
ALLOWED_SITES = ["example.net/en/", "org/fr/"]


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by their id, that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of 20 words seen earlier, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "rest.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes lie in 50-byte strings of earlier documents, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "rest.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 24, its place there, and its shard if there were one more."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), [1.0] * 25).alias("grown_shard"))
    return assign_shards(sized, "doc_id", [1.0] * 24).select(
        "rest.doc_id", "rest.size", "rest.text_crc32", "rest.law", "shard", "slot", "rest.grown_shard")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of BPE tokens, and digests of the ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    path = default_vocabulary()
    tokens = encode_texts(docs, path).select("rest.doc_id", "ids")
    counted = tokens.select("ids", F.struct("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                                            F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256")).alias("about"))
    return decode_ids(counted, path).select("rest.about.*", F.sha2("text", 256).alias("decoded_sha256"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words stand inside ten-word passages of the benchmark, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_benchmark_passages(docs, read_table(spark, folder, "benchmark")).select(
        "rest.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    languages = learn_languages(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), languages).select(
        "rest.doc_id", held_out("rest.doc_id").alias("held_out"), F.col("language").alias("lang_pred"), F.col("probability").alias("score"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_toxicity(docs.where(~held_out()), read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "rest.doc_id", held_out("rest.doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies: five-word n-grams with a Jaccard similarity of 0.8 or more."""
    linked = link_near_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
    return linked.select(F.col("id").alias("doc_id"), F.col("group_id").alias("class_id"), "n_links", "kept", "n_grams")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's group among those of its label: vectors with a cosine of 0.98 or more."""
    linked = link_near_vectors(read_table(spark, folder, "embeddings"))
    return linked.select(F.col("id").alias("vec_id"), "n_links", F.col("group_id").alias("component_id"),
                         F.coalesce(F.col("id") == F.col("group_id"), F.lit(True)).alias("kept"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, by the listed sites or else by path templates learnt from them."""
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), BLOCKED_SITES, ALLOWED_SITES)
    return judged.select("rest.page_id", "host", "path", "rule", "verdict", "template", "purity")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learnt from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    model = learn_quality(docs.where(~held_out()), read_table(spark, folder, "labels").where(~held_out()), known_cols=["n_chars"])
    return score_quality(docs, model, known_cols=["n_chars"]).select(
        "rest.doc_id", held_out("rest.doc_id").alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code of eight parts, what the code loses, and what is lost over all embeddings of its label."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = train_codebooks(vectors, "vec_id", "embedding")
    coded = encode_vectors(vectors, "embedding", codebooks).select("rest.vec_id", "rest.label", "code", "error").checkpoint()
    totals = coded.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))
    piece = F.pmod(F.xxhash64("vec_id", "code"), F.lit(PIECES)).cast("int")
    return coded.withColumn("piece", piece).join(totals, F.col("label").eqNullSafe(F.col("name")) & (F.col("piece") == F.col("part"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(codebook_text(codebooks)), 256).alias("codebooks_sha256"))


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's digest and proof in the corpus's Merkle tree, and whether its row still leads to the root.

    To show that a changed row is found, ``n_chars`` of about every seventh
    document is raised by one before its proof is checked.
    """
    docs = read_table(spark, folder, "documents")
    fields = lambda chars: record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), chars, F.col("text"))
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False)) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", fields(F.col("n_chars")).alias("leaf"), F.when(changed, fields(F.col("n_chars") + 1)).alias("changed"))
    proved = prove_records(leaves, "doc_id", "lang", "leaf").select(
        "rest.doc_id", "rest.leaf", "subroot", "root", F.sha2(proof_nodes(F.col("path")), 256).alias("proof_sha256"),
        fold_proof(F.coalesce("rest.changed", "rest.leaf"), F.col("path")).alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
