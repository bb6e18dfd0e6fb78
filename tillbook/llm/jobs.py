"""Jobs that run the corpus operators on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    log2,
    sha2,
    size,
    transform,
)

from tillbook.llm.decontamination import DecontaminationConfig, detect_contamination
from tillbook.llm.embedding_dedup import GraphSearchConfig, find_near_duplicates
from tillbook.llm.html_extraction import (
    fit_token_weights,
    extract_main_text,
    sample_self_labelled_pages,
)
from tillbook.llm.mixing import MixingConfig, assign_cyclic_weights, plan_mix
from tillbook.llm.quality import QualityTrainingConfig, train_quality_model
from tillbook.llm.secret_scan import RANDOM, SHAPES, SecretScan, find_secrets
from tillbook.llm.text_dedup import TextDedupConfig, assign_duplicate_classes
from tillbook.llm.token_files import TokenLayout, write_token_files
from tillbook.llm.toxicity import LexiconTrainingConfig, learn_lexicon
from tillbook.llm.warc import ArchiveConfig, write_collection
from tillbook.sources.schemas import InputError
from tillbook.sources.tables import SourceTables
from tillbook.sources.workspace import resolve_output_folder

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
EOD_TOKEN_ID = 2
SQL_FOLDER = Path(__file__).with_name("sql")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of a corpus table, defaulting to all columns in its schema."""
    return SourceTables(spark, data_dir, SCHEMAS).read(table, *columns)


def get_default_tokenizer_path() -> str:
    """Return the path to the word-level BPE tokenizer in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError("Name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def build_quality_score_column(
    docs: DataFrame,
    data_dir: str,
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> Column:
    """Train a quality model on the training split of ``docs`` and return its score column."""
    labels = _load_training_labels(docs, data_dir, "quality")
    length_bucket = floor(log2("n_chars"))
    return train_quality_model(docs, labels, [length_bucket], training).score()


def secret_spans(
    spark: SparkSession, data_dir: str, scan: SecretScan = SecretScan()
) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of known-format spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", *_format_span_fields(s))), ","
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    known_format_spans = F.filter("secrets", lambda span: span.kind != RANDOM)
    return find_secrets(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text"), scan
    ).select(
        "doc_id",
        *map(count_secrets, SHAPES),
        sha2(serialize_spans(known_format_spans), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text", "n_chars")
    return _build_predictions(
        docs,
        "quality",
        build_quality_score_column(docs, data_dir, training),
        QUALITY_THRESHOLD,
    )


def source_mix(
    spark: SparkSession, data_dir: str, mixing: MixingConfig = MixingConfig()
) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "source", "text")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), mixing).taken()


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archiving: ArchiveConfig = ArchiveConfig(),
) -> DataFrame:
    """Write the pages as WARC archives, then look up each in the index and read it back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    folder = resolve_output_folder(spark, output_dir, "archived_pages")
    collection = write_collection(pages, folder, archiving)
    records = collection.read(collection.index.of_urls(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, search: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return each embedding's near-duplicates and keep flag, along with the search recall."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    duplicates = find_near_duplicates(embeddings, search)
    return duplicates.vectors.withColumn("audited_recall", lit(duplicates.recall))


def text_duplicates(
    spark: SparkSession, data_dir: str, shingling: TextDedupConfig = TextDedupConfig()
) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    return assign_duplicate_classes(docs, shingling)


def page_texts(
    spark: SparkSession, data_dir: str, training_pages: int = 5000
) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text = extract_main_text(
        col("html"),
        fit_token_weights(sample_self_labelled_pages(pages, training_pages)),
    )
    texts = pages.select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_leaks(
    spark: SparkSession,
    data_dir: str,
    tiling: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Detect and locate benchmark contamination in each document."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    return detect_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark"), tiling
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    training: LexiconTrainingConfig = LexiconTrainingConfig(),
) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    lexicon = learn_lexicon(
        docs, _load_training_labels(docs, data_dir, "toxic"), training=training
    )
    return _build_predictions(docs, "toxic", lexicon.score(), TOXICITY_THRESHOLD)


def token_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str = "",
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Write the documents as token files, then read back each document's location and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    folder = resolve_output_folder(spark, output_dir, "token_checksums")
    tokenizer_file = tokenizer_file or get_default_tokenizer_path()
    return write_token_files(
        docs, folder, tokenizer_file, EOD_TOKEN_ID, layout
    ).checksums()


def _format_span_fields(span: Column) -> tuple[Column, ...]:
    return span.kind, span.start.cast("string"), span.end.cast("string")


def _is_held_out(label: str) -> Column:
    num_folds, holdout_fold = {"quality": (4, 2), "toxic": (5, 0)}[label]
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(holdout_fold)


def _load_training_labels(docs: DataFrame, data_dir: str, label: str) -> DataFrame:
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels", "doc_id", label)
    return labels.filter(~_is_held_out(label)).toDF("doc_id", "label")


def _build_predictions(
    docs: DataFrame, label: str, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out(label).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
