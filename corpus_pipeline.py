"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the corpus data directory. All but the last stage return unmodified rows of ``docs``.

The first four stages preserve extra columns, regardless of their names, including null values.
No stage truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.filesystem import Location
from tillscope.llm.decontamination import drop_contaminated
from tillscope.llm.jaccard import drop_near_duplicates
from tillscope.llm.mixing import mix_sources
from tillscope.llm.quality import drop_low_quality
from tillscope.llm.queries import (
    MIX_OPTIONS,
    train_corpus_quality_model,
    build_token_file_index,
)
from tillscope.llm.stages import resume_stages
from tillscope.llm.tables import read_corpus_table
from tillscope.scratch import materialize, new_scratch_folder, scratch_space
from tillscope.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, abusive, null and blank texts. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(docs, train_corpus_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, with the smallest ID. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that overlaps the benchmark. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, preserving their IDs. Texts with no words are dropped."""
    return mix_sources(docs, **MIX_OPTIONS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each row's offset. A null text encodes to just the EOS token."""
    return build_token_file_index(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write token files to ``--output`` and print each stage's row count."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="folder of the corpus's Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="empty folder for the token files"
    )
    parser.add_argument(
        "--tokenizer-dir", help="the tokenizer's folder (default: $TOKENIZER_DIR)"
    )
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and resume from it"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    if Location(spark, args.output).children():
        parser.error(f"{args.output} is not empty")
    with scratch_space(spark):
        work_dir = args.work_dir or new_scratch_folder(spark, "stages").path
        results = resume_stages(spark, args.data_dir, STAGES[:-1], work_dir)
        for name, stage_df in results.items():
            print(f"{name}: {stage_df.count()} rows")
        *_, mixed_df = results.values()
        index_df = build_token_file_index(mixed_df, args.output, args.tokenizer_dir)
        index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
