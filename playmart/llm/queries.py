"""Queries that run each operator with production settings on a full table in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from playmart.llm import (
    embedding_dedup,
    language,
    mixing,
    neighbours,
    packing,
    secret_scan,
    simhash,
    substrings,
    token_files,
)
from playmart.llm.tokens import token_count
from playmart.sources.parquet import table_path
from playmart.storage.scratch import new_scratch_path


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate 20-word spans; return per-document word counts and a hash of the kept words."""
    deduped_df = substrings.remove_duplicate_substrings(
        _table(spark, source_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.withColumn("kept_sha256", sha2(normalized_text, 256)).drop("text")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2048-token sequences."""
    return build_packing_plan(_table(spark, source_dir, "documents"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, with token IDs replaced by a checksum."""
    chunks_df = packing.split_documents(documents)
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and read back compressed token files, returning each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(_table(spark, source_dir, "documents"), output_dir)
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at a cosine similarity of 0.95."""
    return embedding_dedup.find_near_duplicate_vectors(
        _table(spark, source_dir, "embeddings")
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and its cluster at a maximum Hamming distance of 3."""
    clusters_df = simhash.find_near_duplicate_groups(
        _table(spark, source_dir, "documents")
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose ID is divisible by 100."""
    embeddings = _table(spark, source_dir, "embeddings")
    queries_df = embeddings.filter(col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries_df)


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's regex match counts, a hash of those matches, and all secret spans."""
    documents = _table(spark, source_dir, "documents")
    tagger = secret_scan.fit_tagger(secret_scan.build_training_examples(documents))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(documents, tagger, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample the corpus at its original size with flatter source weights, one row per sample."""
    documents = _table(spark, source_dir, "documents")
    n_tokens = token_count(documents).alias("n_tokens")
    return mixing.mix(documents.select("doc_id", "source", n_tokens))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    documents = _table(spark, source_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = language.fit_languages(documents.filter(~col("held_out")))
    predictions_df = language.identify_languages(documents, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def _table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table_name))
