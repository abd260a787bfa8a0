"""Queries that run the operators on full tables and replace large outputs with digests.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``embeddings.parquet`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    transform,
    trim,
)

from loadlens.llm import presets
from loadlens.llm.language import fit_languages, identify_languages, read_pieces
from loadlens.llm.mixing import allocate_copies, explode_copies
from loadlens.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from loadlens.llm.packing import pack_sequences
from loadlens.llm.repeats import remove_repeated_passages
from loadlens.llm.secret_scan import SECRET_PATTERNS, ENTROPY_KIND, scan_secrets
from loadlens.llm.token_files import read_token_files, write_token_files
from loadlens.llm.tokenizing import ID, vocabulary_file
from loadlens.llm.vector_duplicates import find_vector_duplicates
from loadlens.llm.vector_index import build_index
from loadlens.llm.vector_search import search
from loadlens.llm.words import word_count
from loadlens.sources.tables import table_path
from loadlens.storage import materialize, resolve_output_folder


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def token_file_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files, then read them back and return one row per document."""
    folder = resolve_output_folder(spark, out_dir, "token_files")
    tokenizer_path = vocabulary_file(presets.BYTE_TOKENIZER)
    write_token_files(
        read_corpus(spark, data_dir), folder, tokenizer_path, presets.BYTE_END_ID
    )
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs_df = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    pieces = read_pieces(vocabulary_file(presets.LANGUAGE_VOCAB_FILE))
    model = fit_languages(docs_df.filter(~col("held_out")), pieces)
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report how many words each document contributes."""
    size = word_count(col("text")).alias("size")
    sizes_df = materialize(
        read_corpus(spark, data_dir).select("doc_id", "source", size)
    )
    # Rows with the same id and source get the same copy count. A struct makes the join null-safe.
    join_key = struct("doc_id", "source")
    allocated_df = allocate_copies(
        sizes_df, presets.MIX_CONFIG, col("size")
    ).withColumn("draw", join_key)
    copy_counts_df = (
        explode_copies(allocated_df)
        .groupBy("draw")
        .agg((F.max("copy") + 1).alias("emitted"))
    )
    sampled_words = (col("size") * coalesce("emitted", lit(0))).alias("taken")
    joined_df = allocated_df.join(copy_counts_df, "draw", "left")
    return joined_df.select("doc_id", "size", "source_size", "target", sampled_words)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document. The digest covers only pattern matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != ENTROPY_KIND)
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in SECRET_PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(ENTROPY_KIND),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return the position of each document piece."""
    tokenizer_path = vocabulary_file(presets.WORD_TOKENIZER)
    sequences_df = pack_sequences(
        read_corpus(spark, data_dir), tokenizer_path, presets.WORD_END_ID
    )
    ids = substring("ids", col("offset") * ID.itemsize + 1, col("length") * ID.itemsize)
    digest = crc32(ids).alias("ids_crc32")
    pieces_df = sequences_df.select("sequence_id", "ids", inline("pieces"))
    return pieces_df.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 85% of their three-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_corpus(spark, data_dir), config)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 words or more and hash each document's remaining words."""
    cleaned_df = remove_repeated_passages(read_corpus(spark, data_dir), window_words=35)
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each label, group embeddings connected by a cosine similarity of at least 0.93."""
    return find_vector_duplicates(
        read_embeddings(spark, data_dir), threshold=0.93, within="label"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product, using every twentieth embedding as a query."""
    embeddings_df = read_embeddings(spark, data_dir)
    return search(
        build_index(embeddings_df), embeddings_df.filter(col("vec_id") % 20 == 0), k=20
    )
