"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, pseudonymization, tokenization.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.decontamination import drop_contaminated
from flowsieve.llm.queries import PIECE_MODEL, read_labels
from flowsieve.llm.sentence_pieces import encode_pieces
from flowsieve.llm.simhash import drop_near_duplicates
from flowsieve.llm.surrogates import get_configured_key, pseudonymize
from flowsieve.llm.tokenizing import read_vocabulary
from flowsieve.llm.toxicity import score_toxicity, train_toxicity
from flowsieve.sources.scratch import Workspace, new_folder
from flowsieve.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop rows predicted toxic. Null texts are kept."""
    model = train_toxicity(docs, read_labels(spark, sf_dir, "toxic"))
    return (
        score_toxicity(_wrap_rows(docs), model)
        .where(F.col("predicted") == 0)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id per group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and update ``n_chars`` for the modified texts. All other rows pass through unchanged."""
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_replaced") > 0, updated_row).otherwise(F.col("row"))
    return (
        pseudonymize(_wrap_rows(docs), get_configured_key(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``ids``, ``n_tokens`` and ``round_trip``. Null texts have no ids."""
    return encode_pieces(docs, read_vocabulary(PIECE_MODEL), verify=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    workspace = Workspace(new_folder(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all columns, so operator outputs cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))
