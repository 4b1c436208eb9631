"""The text operators applied to whole tables of a folder.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame with one row per document,
vector, page or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import (
    benchmarks,
    bpe,
    chat,
    collocations,
    embeddings,
    language_model,
    licenses,
    repeats,
    resampling,
    sharding,
    simhash,
    toxicity,
    urls,
)
from ferry.sources.tables import read_table


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them, per document."""
    tokenizer = bpe.read_tokenizer()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer).select("doc_id", "token_ids")
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(key: F.Column, parts: int, part: int) -> F.Column:
    """Whether a document is kept from training: its id's CRC-32 leaves the remainder ``part``."""
    return F.crc32(key.cast("string")) % parts == part


def toxicity_lexicon(spark: SparkSession, tables_dir: str) -> toxicity.Lexicon:
    """The lexicon learned from the labelled documents outside the held-out fifth."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id"), 5, 0))
    return toxicity.fit(read_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and prediction for every document, and whether it was held out of training."""
    lexicon = toxicity_lexicon(spark, tables_dir)
    scored = toxicity.score(read_table(spark, tables_dir, "documents").select("doc_id", "text"), lexicon, name="score")
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and of its trained replies, read back from its examples.

    The last example holds all turns: its context, the reply itself and what follows.
    """
    examples = chat.reply_examples(chat.format_turns(turns))
    whole = F.concat(F.coalesce("context", F.lit("")), F.coalesce(F.concat("target", F.lit(chat.CLOSING)), F.lit("")), "rest")
    read = examples.groupBy("conv_id").agg(
        F.max_by(whole, F.coalesce("reply_at", F.lit(-1))).alias("formatted"),
        F.array_sort(F.collect_list(F.struct("reply_at", "target"))).alias("replies"))
    read = read.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("read"),
                       chat.unescape(F.array_join("replies.target", "")).alias("trained"))
    spoken = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


#: Hosts and paths that the page filter allows or blocks.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, with the places of the plain license phrases.

    ``labels`` holds those of all phrases and signatures. ``licenses`` leaves out a phrase that is part of another
    license's name, as "cc by" is of "cc by nc".
    """
    found = licenses.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("detections", lambda d: d.phrase)
    other = lambda d: F.exists("detections", lambda e: e.kept & (e.start <= d.start) & (e.end >= d.end)
                               & (F.regexp_replace(e.label, "-[0-9].*", "") != d.label))
    labels_of = lambda those: F.transform(F.filter("detections", those), lambda d: d.label)
    surest = F.coalesce(F.array_max(F.transform("detections", lambda d: d.priority + 1)), F.lit(0))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda d: d.start)).alias("first_word"),
        F.array_max(F.transform(phrases, lambda d: d.start)).alias("last_word"),
        listed(labels_of(lambda d: d.phrase)).alias("base_labels"), listed(labels_of(lambda d: d.phrase | d.kept)).alias("labels"),
        F.least(surest / 8, F.lit(1.0)).alias("score"),
        listed(labels_of(lambda d: F.when(d.phrase, ~other(d)).otherwise(d.kept))).alias("licenses"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to earlier ones that hold the same 50 bytes, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), length=50)
    return found.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start), F.lit(0)).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for each benchmark item that a document holds, with the passage that shows it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmarks.find_items(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's near-duplicates by cosine: their number, and the smallest id they reach."""
    found = embeddings.near_duplicates(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), similarity=0.95)
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under word counts and under the neural model."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 7, 2))
    return language_model.score(docs, ~F.col("held_out"), key="doc_id").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most, with their counts and scores."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), limit=2000, least=100)


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, with the rank of the twentieth that is drawn by it.

    Documents of fewer than 20 words are not drawn.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = resampling.score(docs, read_table(spark, tables_dir, "benchmark")).drop("text")
    return resampling.draw(scored, 5, F.col("n_words") >= 20).select("doc_id", "n_features", "weight", "score", "rank")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and checksum of every document, with its place in one of eight shuffled shards of equally many rows."""
    docs = sharding.into_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
