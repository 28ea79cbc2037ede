"""From raw documents to a plan of training sequences, in five stages.

Each stage takes a SparkSession, the output of the previous stage and the source directory. All
stages except the last preserve the input columns.

    python corpus_pipeline.py SOURCE OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from playmart.llm import language, mixing, secret_scan, simhash
from playmart.llm.queries import build_packing_plan
from playmart.llm.tokens import token_count
from playmart.session import build_session
from playmart.sources.parquet import table_path
from playmart.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    Texts that are null or contain no letters are dropped. If no document is labeled, all are.
    """
    return language.keep_identified(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group, the one with the lowest id, even if rows repeat."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Rows with no secrets or null text are unchanged."""
    tagger = secret_scan.fit_tagger(secret_scan.build_training_examples(docs))
    redacted = secret_scan.redact_secrets(
        docs.select(struct("*").alias("row"), "text"), tagger
    )
    redacted_length = when(col("text") != col("row.text"), length("text"))
    row = col("row").withField("n_chars", coalesce(redacted_length, "row.n_chars"))
    return redacted.select(row.withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Copies of a document keep its id."""
    n_tokens = token_count(docs).alias("n_tokens")
    docs_with_counts = docs.select(
        struct("*").alias("document"), "doc_id", "source", n_tokens
    )
    return mixing.mix(docs_with_counts).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 2048-token sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.output)
