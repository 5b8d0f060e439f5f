"""Training-corpus pipeline: from raw documents to token ids.

Stages run in order; each reads what the one before it kept, stored as Parquet.
All but the last return the columns of ``documents``:

1. toxicity: documents that the factorization machine calls toxic go.
2. near duplicates: one document of each group of similar texts stays.
3. secrets: found secrets are replaced by a mark.
4. mixing: each source is taken as often as its target weight says.
5. encoding: the remaining texts as SentencePiece ids, with their places in the text, and decoded again.

Null texts are read as empty: they have no secrets, no near duplicates and no words to
mix, and encode to the begin and end marks alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsift.llm import mixing, pieces, secret_scan, shingle_join, toxicity
from vecsift.llm.columns import join_small, unused_name, word_count
from vecsift.session import fresh_folder, materialize
from vecsift.sources import files
from vecsift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below 0.5; the model learns from ``labels``.

    Null and empty texts have the score of a text without known terms.  Rows that repeat an id are
    scored each by its own text.
    """
    model = toxicity.train_on_tables(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "labels")
    )
    score = unused_name(docs, "toxicity")
    scored = toxicity.score_toxicity(docs, model, into=score)
    return scored.where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts.

    Every row is a document of its own, also if it repeats an id or has none; a row
    without an id stays only if its whole group has none.
    """
    # Stored, as the row numbers would differ if they were computed again.
    path = fresh_folder(spark, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    links = shingle_join.link_documents(numbered.select("_row", "text"), key="_row")
    followers = materialize(links.where("_row != component_id").select("_row", "component_id"))
    heads = followers.select(F.col("component_id").alias("_row"), "component_id").distinct()
    members = materialize(followers.unionByName(heads))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = (
        join_small(numbered.select("_row", "doc_id"), members, "_row")
        .groupBy("component_id")
        .agg(F.min(order)["_row"].alias("_row"))
    )
    repeated = materialize(members.join(kept, "_row", "left_anti").select("_row"))
    return join_small(numbered, repeated, "_row", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and count the characters of changed texts anew.

    Null and empty texts stay as they are; repeated rows are changed alike.
    """
    spans = unused_name(docs, "spans")
    scanned = secret_scan.scan_secrets(docs, fresh_folder(spark, "secret-ledger"), into=spans)
    clean = scanned.withColumn("text", secret_scan.redact(F.col("text"), F.col(spans)))
    length = F.when(F.size(spans) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target.

    Documents without words stay once; rows that repeat an id are documents of their own.
    """
    words, mix = unused_name(docs, "words"), unused_name(docs, "mix")
    mixed = mixing.mix(docs.withColumn(words, word_count(F.col("text"))), size=words, into=mix)
    return mixing.repeat_as_mixed(mixed, words, mix).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, edges, n_tokens, ids_sha256, decoded``: every text's token ids and back.

    The ids carry begin and end marks; ``edges`` are the byte offsets between them in the text.  A null
    text is read as empty.  Repeated rows each get their own row.
    """
    return pieces.encode_texts(docs, pieces.read_model(), marks=True, decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows.

    Each stage's rows are stored below the shared work folder, so a lost executor
    repeats no earlier stage.  They are deleted once the next stage is stored.
    """
    docs, last = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = fresh_folder(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if last:
            files.delete_own(spark, last)
        last = path
    return docs
