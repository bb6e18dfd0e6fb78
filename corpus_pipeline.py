"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a Spark session, the output of the previous stage, and the data directory, which
also holds the labels and the benchmark. Every stage except the last preserves its input columns.
Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import jobs
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.mixing import assign_cyclic_weights, plan_mix
from tillbook.llm.text_dedup import drop_near_duplicates
from tillbook.llm.token_files import write_token_files
from tillbook.sources.workspace import materialize, resolve_output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Null text is scored as empty. Without labels, keep all rows."""
    return docs.filter(
        jobs.build_quality_score_column(docs, sf_dir) >= jobs.QUALITY_THRESHOLD
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (the smallest ID) per near-duplicate group, plus all rows with a null ID."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop each row whose own text leaks a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Texts with no words are dropped."""
    return plan_mix(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, even duplicate or empty, to token files; return locations and checksums."""
    token_dir = resolve_output_folder(spark, output_dir, "corpus_tokens")
    token_files = write_token_files(
        docs, token_dir, jobs.get_default_tokenizer_path(), jobs.EOD_TOKEN_ID
    )
    return token_files.checksums()


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet for the next.

    Token files are written to ``output_dir``, by default a new folder in ``spark.checkpoint.dir``.
    """
    stages = dict(STAGES)
    if output_dir:
        stages["token_files"] = partial(write_tokens, output_dir=output_dir)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for stage in stages.values():
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
