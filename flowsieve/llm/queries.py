"""Queries that run each operator on a directory of tables with the production parameters.

``documents``   ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
``labels``      ``quality`` and ``toxic``, each 0 or 1, for a subset of ``doc_id`` values
``benchmark``   the ``item_id`` and ``text`` of evaluation items that must be excluded from training
``pages``       ``page_id``, ``url`` and raw ``html``
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.decontamination import flag_contaminated
from flowsieve.llm.line_quality import score_quality, train_quality
from flowsieve.llm.quality_rules import apply_quality_rules
from flowsieve.llm.sentence_pieces import encode_pieces
from flowsieve.llm.simhash import near_duplicate_groups
from flowsieve.llm.style_tree import extract_main_text
from flowsieve.llm.substrings import remove_repeated_passages
from flowsieve.llm.surrogates import get_configured_key, pseudonymize
from flowsieve.llm.token_store import TokenStore
from flowsieve.llm.tokenizing import library_encoder, read_vocabulary
from flowsieve.llm.toxicity import score_toxicity, train_toxicity
from flowsieve.sources.scratch import new_folder
from flowsieve.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels is ``held_out`` from training for evaluation."""
    docs = _read_texts(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = train_toxicity(docs, read_labels(spark, data_dir, "toxic").where(~held_out))
    return score_toxicity(docs.withColumn("held_out", held_out), model).drop("text")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it passes the default quality rules, and which rules it fails."""
    return apply_quality_rules(_read_texts(spark, data_dir)).drop("text")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the labels is ``held_out`` from training for evaluation."""
    docs = _read_texts(spark, data_dir)
    held_out = _assign_fold(3) == 1
    model = train_quality(
        docs, read_labels(spark, data_dir, "quality").where(~held_out)
    )
    return score_quality(docs.withColumn("held_out", held_out), model).drop(
        "text", "line_scores"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    return pseudonymize(_read_texts(spark, data_dir), get_configured_key(spark))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams seen in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        _read_texts(spark, data_dir), window_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def stored_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then decode it to return each document's position, length and checksum."""
    encode = library_encoder(spark, read_vocabulary(WORD_TOKENIZER), by_word=True)
    store = TokenStore.write(
        _read_texts(spark, data_dir), new_folder(spark, "token-store"), encode, END_ID
    )
    return store.documents(with_ids=False)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking pairs within Hamming distance 3."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, reporting how many items match and how closely."""
    return flag_contaminated(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_pieces(
        _read_texts(spark, data_dir), read_vocabulary(PIECE_MODEL), verify=True
    ).drop("text")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the ``labels`` table in the (``doc_id``, ``label``) schema that the classifiers expect."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
