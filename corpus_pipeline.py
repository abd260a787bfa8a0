"""Convert raw documents into packed training sequences in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return exactly the columns of ``documents``. The first stage drops null or empty
text; later stages would treat it as having no words. Nulls in other columns are preserved. Texts
are processed in full regardless of length, duplicate rows are kept or dropped together, and empty
input produces empty output.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from loadlens.llm import presets
from loadlens.llm.language import fit_languages, identify_languages, read_pieces
from loadlens.llm.mixing import mix_sources
from loadlens.llm.near_duplicates import drop_near_duplicates
from loadlens.llm.packing import pack_sequences
from loadlens.llm.queries import read_corpus
from loadlens.llm.secret_scan import scan_secrets
from loadlens.llm.tokenizing import vocabulary_file
from loadlens.session import build_session
from loadlens.storage import ScratchFolder, get_shared_root

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# The predicted language must be at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop low-confidence documents.

    This drops gibberish, unseen scripts and texts with no letters. If no document is labelled,
    all documents are dropped.
    """
    model = fit_languages(
        docs, read_pieces(vocabulary_file(presets.LANGUAGE_VOCAB_FILE))
    )
    scored_df = identify_languages(docs.select(*COLUMNS), model)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. Documents without secrets are unchanged."""
    n_chars = when(size("secrets") > 0, length("redacted")).otherwise(col("n_chars"))
    redacted_df = scan_secrets(docs).withColumns(
        {"text": col("redacted"), "n_chars": n_chars}
    )
    return redacted_df.select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original ID."""
    return mix_sources(docs.select(*COLUMNS), presets.MIX_CONFIG)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into cost-balanced sequences of 2048 tokens."""
    packed_df = pack_sequences(
        docs, vocabulary_file(presets.WORD_TOKENIZER), presets.WORD_END_ID
    )
    return packed_df.withColumn("doc_ids", col("pieces.doc_id"))


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage as Parquet.

    Each intermediate table is deleted once the next one is written.
    """
    docs = read_corpus(spark, sf_dir)
    previous_dir = None
    for name, stage in PIPELINE_STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_dir = ScratchFolder(spark, get_shared_root(spark), name)
        stage_df.write.parquet(stage_dir.path)
        if previous_dir:
            previous_dir.discard()
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the packed sequences")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
