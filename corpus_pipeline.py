"""Turn raw documents into training tokens: filter toxic text, deduplicate, decontaminate, mix sources and tokenize.

Every stage takes (spark, docs, sf_dir) and processes all of `docs`; `sf_dir` is the input table directory described in
`voltframe.llm.queries`. All stages except the last preserve the columns of `docs`, including extra ones, and empty
input produces empty output. When a stage selects one of several rows that differ only in columns it doesn't read, it
breaks the tie by taking the row that sorts first on those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.llm.decontamination import drop_contaminated
from voltframe.llm.mixing import assign_cyclic_weights, mix_documents
from voltframe.llm.queries import (
    SOURCE_WEIGHT_CYCLE,
    read_table,
    store_tokens,
    toxicity_model,
)
from voltframe.llm.simhash import drop_near_duplicates
from voltframe.llm.toxicity.scoring import drop_toxic
from voltframe.workspace import temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar fitted to the labels in `sf_dir`. Keep null and empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item in `sf_dir`. Each row is checked independently on its own text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its exact word budget. Texts with no words are dropped."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards and read back (doc_id, start, n_tokens, ids_crc32)."""
    return store_tokens(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and write token shards to `output_dir` or a new directory.

    Each stage reads the previous stage's output from Parquet in the shared directory; these intermediate tables are
    deleted at the end. An interrupted run can be restarted with the same `output_dir`.
    """
    *transform_stages, (_, write_output) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as materialize_table:
        for name, stage in transform_stages:
            docs = materialize_table(stage(spark, docs, sf_dir), name)
        return write_output(spark, docs, sf_dir, output_dir)
