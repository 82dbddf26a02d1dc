"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All
stages but the last preserve their input columns, regardless of name, and empty input produces
empty output. ``run`` checkpoints each stage to shared storage, so losing an executor requires
recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from leafline.llm import jobs, packing
from leafline.llm.mixing import apply_mix
from leafline.llm.simhash import drop_near_duplicates
from leafline.sources.tables import write_table
from leafline.workspace import resolve_output_folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier fitted to ``docs``. Null text is scored as empty."""
    return docs.filter(
        jobs.quality_model(docs, sf_dir).score(col("text")) >= jobs.MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per near-duplicate group. Null and blank texts form one group.

    Rows without an id are dropped.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, has its target share of words.

    Documents are repeated, truncated or dropped. Repeated documents keep their id, truncated ones
    get an updated ``n_chars``, and those with no words are dropped.
    """
    mixed_df = apply_mix(docs, jobs.plan_weighted_mix(docs))
    if "n_chars" not in docs.columns:
        return mixed_df
    n_chars = col("n_chars")
    length = F.length("text")
    return mixed_df.withColumn(
        "n_chars", when(n_chars > length, length).otherwise(n_chars)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack their pieces into sequences.

    Null text is treated as empty. Pieces keep their token ``ids``, so
    ``packing.assemble_sequences`` needs only this table.
    """
    packed_df = packing.pack_pieces(jobs.tokenize_documents(docs), jobs.SEQUENCE_TOKENS)
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each writes a Parquet table that the next one reads."""
    output_folder = resolve_output_folder(spark, output_dir)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_folder}/{name}")
    return docs
