"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the extract directory. All but
the last preserve their input columns, regardless of column names. Every stage processes texts of
any length in full, accepts nulls in any column, and returns an empty result for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tickledger.llm import language, mixing, queries
from tickledger.llm.cli import job_options, job_session
from tickledger.llm.frames import CARRIED, restore_carried_columns
from tickledger.llm.jaccard import drop_near_duplicates
from tickledger.llm.packing import pack_best_fit
from tickledger.llm.stages import run_stages
from tickledger.llm.substrings import remove_repeated_passages
from tickledger.llm.tokens import Vocabulary, tokenize_into_pieces
from tickledger.llm.words import word_count
from tickledger.workspace import new_temp_path

# Text in an unknown script scores below this; a sentence in a known language scores well above.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    Documents with a null `lang` are scored like any other. If no document is labelled, there is
    no training data, so every text containing a letter is kept.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(language.meets_language_threshold(model, MIN_LANGUAGE_SCORE))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard >= 0.8), keeping the lowest id per group.

    Rows with a null id or no words are kept. Exact duplicate rows are reduced to one copy.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 20-word window.

    Documents that lose all their words are dropped. Null, empty and unaffected texts are unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", _pack_other_columns())
    )
    is_unchanged = col("n_removed") == 0
    remaining_df = deduped_df.where(is_unchanged | (col("n_removed") < col("n_words")))
    return _with_updated_text(remaining_df, is_unchanged)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow the cyclic weights 5, 2, 1.

    Upsampled documents keep their ids. One text per source may be truncated to fit the budget.
    Null is treated as a separate source, and texts without words are dropped.
    """
    size = word_count(col("text")).alias("size")
    sized_df = docs.select("doc_id", "text", "source", size, _pack_other_columns())
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE)
    mixed_df = mixing.expand_allocations(mixing.allocate_by_weight(sized_df, weights))
    return _with_updated_text(
        mixed_df, col("taken") >= (col("epoch") + 1) * col("size")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and position in a 1024-token sequence.

    Copies of a document are packed independently. Null text yields only the end-of-document token.
    """
    vocabulary = Vocabulary.load(queries.TOKENIZER_FILE)
    pieces_df = tokenize_into_pieces(
        docs, vocabulary, queries.END_OF_DOCUMENT_ID, queries.SEQUENCE_TOKENS
    )
    return pack_best_fit(pieces_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on an extract's documents, materializing each stage as Parquet."""
    return run_stages(spark, STAGES, sf_dir, new_temp_path(spark, "pipeline"))


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's table to an output directory. Rerun the same command to resume."""
    args = ArgumentParser(description=main.__doc__, parents=[job_options()]).parse_args(
        argv
    )
    with job_session(args.master) as spark:
        run_stages(spark, STAGES, args.extract, args.output)


def _pack_other_columns() -> Column:
    """Pack all columns into a struct, blanking `text` to avoid duplicating it."""
    return struct("*").withField("text", lit("")).alias(CARRIED)


def _with_updated_text(df: DataFrame, is_unchanged: Column) -> DataFrame:
    """Restore the carried columns with the new `text`, recomputing `n_chars` for changed rows."""
    updated_columns = {"text": col("text")}
    if "n_chars" in df.schema[CARRIED].dataType.names:
        updated_columns["n_chars"] = when(
            is_unchanged, col(CARRIED)["n_chars"]
        ).otherwise(length("text"))
    return restore_carried_columns(df, updated_columns)


if __name__ == "__main__":
    main()
