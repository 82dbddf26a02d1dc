"""Corpus jobs that apply each operator to its input table with production settings.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

import os
from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad

from leafline.llm import mixing, packing, warc
from leafline.llm.embedding_dedup import find_near_duplicate_embeddings
from leafline.llm.licence_catalogue import build_licence_catalogue, read_licences
from leafline.llm.licences import scan_licences
from leafline.llm.neighbours import NeighbourIndex, recall
from leafline.llm.quality import QualityModel
from leafline.llm.simhash import group_near_duplicates
from leafline.llm.token_store import TokenStore
from leafline.llm.tokens import DocumentEncoder
from leafline.llm.url_filter import classify_urls
from leafline.operators.small_tables import create_local_table
from leafline.sources.folders import write_report
from leafline.workspace import checkpoint, resolve_output_folder

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# DuckDB query that returns the same result as ``archive_pages``.
ARCHIVE_PAGES_SQL = (resources.files(__package__) / "archive_pages.sql").read_text(
    "utf-8"
)

# Selects the 20% of documents whose labels are held out for evaluation.
_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model to ``documents`` using the positive labels outside the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return QualityModel.fit(
        documents, labels.filter(f"quality = 1 AND NOT {_HOLDOUT_PREDICATE}")
    )


def plan_weighted_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix that preserves the corpus size, assigning ``SOURCE_WEIGHTS`` round-robin."""
    word_counts = mixing.count_words(documents)
    return mixing.plan_mix(
        word_counts, mixing.cyclic_weights(word_counts, SOURCE_WEIGHTS)
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize ``documents`` into chunks of token ids that each fit in a training sequence."""
    encoder = _load_document_encoder(documents.sparkSession, tokenizer_path, end_id=0)
    return packing.encode_pieces(documents, encoder, SEQUENCE_TOKENS)


def score_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a quality model using only positive labels, save it, and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = quality_model(documents, data_dir)
    model.save(spark, resolve_output_folder(spark, output_dir))
    score = model.score(col("text")).alias("score")
    scored = documents.select(
        "doc_id", expr(_HOLDOUT_PREDICATE).alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write pages to WARC archives and return their index. Duplicate payloads become revisits."""
    path = resolve_output_folder(spark, output_dir)
    pages = read_corpus_table(spark, data_dir, "pages")
    chunks = warc.pages_to_chunks(pages, datetime.fromisoformat(captured_at))
    records = warc.build_record_index(
        warc.read_archives(warc.write_archives(chunks, path), path)
    )
    return records.selectExpr(
        f"bigint(replace(record_id, '{warc.PAGE_URN}')) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        f"bigint(replace(refers_to, '{warc.PAGE_URN}')) AS refers_to",
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL, by explicit rule or by inference from its path template."""
    rules = create_local_table(
        spark, "host string, path string, verdict string", URL_RULES
    )
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to sample from each document for the weighted source mix."""
    return plan_weighted_mix(read_corpus_table(spark, data_dir, "documents"))


def group_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as token ids to wavelet-matrix shards and return their index."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoder = _load_document_encoder(spark, tokenizer_path, end_id=1)
    store = TokenStore.write(
        documents, resolve_output_folder(spark, output_dir), encoder
    )
    return _with_checksum(store.documents())


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit decreasing bin packing."""
    chunks = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    return packing.pack_pieces(_with_checksum(chunks), SEQUENCE_TOKENS)


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and mark one per group as kept."""
    return find_near_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def find_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query_every: int = 50,
    k: int = 5,
    measure_recall: bool = False,
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours for ids divisible by ``query_every``.

    If ``measure_recall`` is set, also write recall against brute-force search to ``recall.json``.
    """
    path = resolve_output_folder(spark, output_dir)
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = NeighbourIndex.build(embeddings, f"{path}/index")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    neighbours = index.search(queries, k)
    if measure_recall:
        neighbours = checkpoint(neighbours)
        recall_at_k = recall(neighbours, index.search_exactly(queries, k))
        write_report(spark, path, "recall", {"recall": recall_at_k})
    return neighbours


def find_licences(
    spark: SparkSession, data_dir: str, licence_dir: str | None = None
) -> DataFrame:
    """Identify documents that match a known licence or contain a known licence notice.

    ``licence_dir`` is a folder of ``<licence>.txt`` files that extends the built-in catalogue.
    """
    catalogue = build_licence_catalogue(spark)
    if licence_dir:
        catalogue = catalogue.unionByName(
            read_licences(spark, licence_dir), allowMissingColumns=True
        )
    return scan_licences(read_corpus_table(spark, data_dir, "documents"), catalogue)


def _load_document_encoder(
    spark: SparkSession, tokenizer_path: str | None, end_id: int
) -> DocumentEncoder:
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return DocumentEncoder(spark, path, end_id)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
