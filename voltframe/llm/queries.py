"""Jobs that run the corpus operators on a folder of tables, with production settings.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `benchmark` (item_id,
text), `pages` (page_id, url, html), `conversations` (conv_id, turn, role, text) and `embeddings` (vec_id, embedding,
label), each stored as NAME.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.bpe.decoding import decode_ids
from voltframe.llm.bpe.encoding import encode_texts
from voltframe.llm.bpe.ranks import read_ranks
from voltframe.llm.chat import render_speaker_perspectives
from voltframe.llm.collocations.mining import mine_collocations
from voltframe.llm.decontamination import find_contamination
from voltframe.llm.hard_negatives import mine_hard_negatives
from voltframe.llm.mixing import assign_cyclic_weights, plan_mix
from voltframe.llm.repeats.removal import remove_repeats
from voltframe.llm.simhash import near_duplicate_groups
from voltframe.llm.tokens.store import read_token_shards, write_token_shards
from voltframe.llm.toxicity.learning import fit_toxicity
from voltframe.llm.toxicity.scoring import ToxicityModel, score_toxicity
from voltframe.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from voltframe.session import use_local_defaults
from voltframe.workspace import resolve_output_folder

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Hostname patterns for gambling, pills, pornography, spam and ad tracking. Used as a fallback when no rule matches.
SUSPECT_HOSTS = (
    "*casino*",
    "*-bets.*",
    "*pills*",
    "*porn*",
    "adult-*",
    "spam-*",
    "ads-*",
)
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `sf_dir`.

    Also caps Arrow batches at 8 MB, unless the session already sets a limit. Each task holds several off-heap copies
    of a batch, and Spark's default is eight times larger.
    """
    use_local_defaults(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 4-word shingles and its connected component at Hamming distance <= 4."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's URL verdict and matching rule. If no rule matches, only suspect hosts are blocked."""
    fallback_rules = [UrlRule(BLOCK, host) for host in SUSPECT_HOSTS]
    return apply_url_rules(
        read_table(spark, sf_dir, "pages"), URL_RULES, fallbacks=fallback_rules
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the third that is held out from training. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity grammar on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return fit_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, prediction and number of matched clauses."""
    scores = score_toxicity(
        read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "score", "predicted", F.size("clauses").alias("n_clauses")
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings, and return per-document counts and a digest of what remains."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix, with at most three epochs per source."""
    docs = read_table(spark, sf_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation's messages as ChatML once per participant, with their positions and the loss mask."""
    return render_speaker_perspectives(read_table(spark, sf_dir, "conversations"))


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether and where each document shares a 13-gram with a benchmark item, allowing two substituted words."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token shards, then read back and return each document's location, length and checksum.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    folder = resolve_output_folder(docs.sparkSession, output_dir)
    write_token_shards(
        docs, folder, _tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return read_token_shards(docs.sparkSession, folder, with_ids=False)


def packed_tokens(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token shards; see `store_tokens`."""
    return store_tokens(read_table(spark, sf_dir, "documents"), output_dir)


def byte_pair_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    ranks = read_ranks(_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    encoded = encode_texts(read_table(spark, sf_dir, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        "ids",
    )
    return (
        decode_ids(encoded, ranks)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring bigrams and trigrams per language, among those occurring at least ten times."""
    return mine_collocations(read_table(spark, sf_dir, "documents"))


def noisy_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine ten hard negatives for each of five positives per anchor, using every hundredth vector as an anchor.

    Every seventh label is shifted by one to simulate label noise, which the upper bound on negatives' scores guards
    against.
    """
    noisy_label = F.when(
        F.col("vec_id") % 7 == 0, (F.col("label").cast("long") + 1) % 10
    ).otherwise(F.col("label"))
    vectors = read_table(spark, sf_dir, "embeddings").withColumn("label", noisy_label)
    return mine_hard_negatives(vectors, is_anchor=F.col("vec_id") % 100 == 0)


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"
