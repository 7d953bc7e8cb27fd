"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import stages
from riskloom.sources.output import Output
from riskloom.sources.tables import read_table

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("jaccard_join", stages.deduplicate),
    ("decontamination", stages.remove_benchmark_leaks),
    ("secret_scan", stages.redact_secrets),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the token ids of the remaining documents.

    Each stage's output is checkpointed to Parquet under the stage name, so nothing is computed twice and losing an
    executor only recomputes part of one stage. Fails if ``output_dir`` already contains stage outputs.
    """
    output = Output(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(output.path(name))
        docs = spark.read.parquet(output.path(name))
    return docs
