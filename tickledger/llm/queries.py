"""Queries that apply the corpus operators to an extract's tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from tickledger.llm import language, line_quality, mixing
from tickledger.llm.embedding_dedup import embedding_components
from tickledger.llm.frames import stored
from tickledger.llm.jaccard import jaccard_components
from tickledger.llm.licenses import scan_licenses
from tickledger.llm.packing import pack_best_fit
from tickledger.llm.substrings import remove_repeated_passages
from tickledger.llm.tokens import Vocabulary, tokenize_into_pieces
from tickledger.llm.top_k import top_k_inner_products
from tickledger.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from tickledger.llm.words import normalise_whitespace, word_count
from tickledger.sources.extract import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences, with a checksum of each piece's token ids."""
    documents = _read_table(spark, sf_dir, "documents")
    vocabulary = Vocabulary.load(TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        documents, vocabulary, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component and link count at 4-word shingle Jaccard >= 0.85."""
    return jaccard_components(
        _read_table(spark, sf_dir, "documents"), shingle_words=4, threshold=0.85
    )


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation, with source weights cycling through 5, 2 and 1."""
    size = word_count(col("text")).alias("size")
    sizes_df = stored(
        _read_table(spark, sf_dir, "documents").select("doc_id", "source", size)
    )
    allocations_df = mixing.allocate_by_weight(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHT_CYCLE)
    )
    return allocations_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to character models."""
    pages = _read_table(spark, sf_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's component, link count and keep flag at a cosine threshold of 0.95."""
    return embedding_components(
        _read_table(spark, sf_dir, "embeddings"), threshold=0.95
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's quality, holding out one third of the labels from training."""
    documents = _read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    labels = _read_table(spark, sf_dir, "labels").where(~is_held_out)
    scored_df = line_quality.score_quality(
        documents, line_quality.fit_quality_model(documents, labels)
    )
    prediction = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best licence match, its passage and a comma-separated licence list."""
    scanned_df = scan_licenses(
        _read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    licenses_csv = array_join("licenses", ",").alias("licenses")
    return scanned_df.select("doc_id", "license", "dice", "passage", licenses_csv)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return word counts and a hash of each remaining text."""
    documents = _read_table(spark, sf_dir, "documents").select("doc_id", "text")
    digest = sha2(normalise_whitespace(col("text")), 256).alias("kept_sha256")
    deduped_df = remove_repeated_passages(documents, window_words=20)
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    documents = _read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = language.fit_language_model(documents.where(~is_held_out))
    predictions_df = language.identify_language(documents, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 integer inner products for each vector whose id is divisible by 100."""
    embeddings = _read_table(spark, sf_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % 100 == 0)
    return top_k_inner_products(queries, embeddings, k=10, scale=1024)


def _read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
