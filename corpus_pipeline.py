"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last return rows of `documents` unchanged, including extra columns and null ids. Every stage
handles texts of any length without truncation and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import exact_dedup, mixing, packing, quality, simhash
from tillstream.llm.queries import LANGUAGE_TARGETS, labelled_languages, read_table
from tillstream.scratch import new_scratch_path, scratch_scope
from tillstream.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the input documents and drop those it rejects.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return quality.fit_quality_model(docs).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty and null ids rank lowest. Duplicate rows are reduced to one.
    """
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component.

    Documents are linked if the SimHashes of their 4-word shingles are within Hamming distance 4.
    Texts without words form one group, and null ids rank last. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_copies(docs, shingle_words=4, max_distance=4)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages to their target shares, without upsampling.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return mixing.mix(
        docs, labelled_languages(spark, sf_dir), LANGUAGE_TARGETS, max_rate=1.0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    Null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_targets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each stage's output as Parquet.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args()
    chunks_df = run(build_session("corpus pipeline"), args.data_dir)
    packing.assemble_sequences(chunks_df).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
