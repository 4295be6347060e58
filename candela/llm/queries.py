"""Named jobs over a folder's corpus tables, one for each operator.

Each takes the session and the folder, runs its operator over the whole table
and returns one row per document (vector, page, piece). Texts are returned as
digests where a caller needs to compare results only; the operators
themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.byte_repeats import drop_repeated_bytes
from candela.llm.byte_pairs import decoded, encoded
from candela.llm.fingerprints import fingerprint, likeness
from candela.llm.mixing import curriculum
from candela.llm.near_duplicates import near_duplicates
from candela.llm.near_vectors import near_vectors
from candela.llm.packing import pack
from candela.llm.passages import drop_repeated_passages
from candela.llm.periodic_runs import collapse_runs
from candela.llm.quality import quality_score, train
from candela.llm.site_lines import drop_boilerplate
from candela.llm.stored import stored
from candela.llm.tables import table
from candela.llm.url_filter import Rule, judge_urls
from candela.operators.running import with_total_before

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

#: Strings that are one token of the byte-level vocabulary.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by their id, whose labels no model learns from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a line field trained on the labels outside the held-out third."""
    documents = table(spark, folder, "documents")
    model = train(documents, table(spark, folder, "labels").filter(~held_out(F.col("doc_id"))))
    scores = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half comes from
    the next document, with the estimated likeness to both.

    Documents follow each other by doc_id, a missing one before all others, and
    the first comes after the last. Rows that repeat a doc_id have the same next
    document; if that one is repeated itself, its smallest text is taken.
    """
    first = F.lit(-(1 << 63))
    documents = table(spark, folder, "documents").select(F.coalesce("doc_id", first).alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = documents.groupBy("place").agg(F.max(F.length("text")).alias("longest"))
    numbered = stored(with_total_before(sizes, [F.col("place")], "number"), "numbered")
    count = F.lit(numbered.count())
    following = numbered.select(F.pmod(F.col("number") - 1, count).alias("number"), F.col("place").alias("next_place"))
    pairs = stored(numbered.withColumnRenamed("place", "id").join(following, "number").drop("number"), "next-documents")
    # A text first meets the row of the document before it, which takes its beginning,
    # then its own row. Both joins read the same columns by place, so one shuffle serves both.
    texts = documents.withColumn("fingerprint", fingerprint(F.col("text")))
    head = F.left("text", F.floor(F.col("longest") / 2).cast("int"))
    heads = texts.join(pairs, texts.place == pairs.next_place).groupBy("id").agg(
        F.min(F.struct(head.alias("head"), F.col("fingerprint").alias("print"))).alias("next")
    )
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = texts.join(heads, texts.place == heads.id).select(
        F.nullif("place", first).alias("doc_id"), size.cast("long").alias("n_chars"), "fingerprint", F.col("next.print").alias("next_print"),
        F.concat(F.left("text", size - half), F.left("next.head", half)).alias("edited"),
    )
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_print"
    ).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_print")).alias("near_next"),
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier in the corpus."""
    kept = drop_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that stand in earlier documents."""
    kept = drop_repeated_bytes(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups embeddings of the same label with a cosine of 0.93 or more; the smallest id of each group is kept."""
    return near_vectors(table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes, with sources weighing 3, 1, 2 in turn.
    Repeated rows each come back."""
    plan = curriculum(table(spark, folder, "documents"))
    return plan.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents that share 75% of their five-word shingles; the smallest id of each group is kept."""
    return near_duplicates(table(spark, folder, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def site_boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats over many documents."""
    documents = table(spark, folder, "documents")
    kept = drop_boilerplate(documents.select("doc_id", "source", "text", F.size(F.split("text", "\n", -1)).alias("n_lines")))
    left = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n", -1)))
    return kept.select("doc_id", "source", "n_lines", left.alias("n_kept"), "text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """A place for every document's tokens in sequences of 2048; the vocabulary is in the folder named by TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(table(spark, folder, "documents"), ranks, SPECIAL_TOKENS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page's URL, by rule or by what its host's path templates have shown."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """How every document repeats itself: its number of runs, the run with most
    periods (the first among equals), and digests of all runs and of the text without repeats."""
    found = collapse_runs(documents)
    run = "struct<start: bigint, length: bigint, period: bigint>"
    longer = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    top = F.aggregate("runs", F.lit(None).cast(run), lambda best, r: F.when(longer(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), lines.alias("lines"), "text").select(
        "doc_id", "n_runs", "top.*", F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document by the vocabulary in the folder named by TOKENIZER_DIR and decodes the ids again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = encoded(table(spark, folder, "documents"), ranks)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
