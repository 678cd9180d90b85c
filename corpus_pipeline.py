"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing ``documents``, ``labels`` and ``benchmark``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import cli
from tallyhouse.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("simhash_near_dedup", stages.keep_one_of_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.keep_uncontaminated),
    ("best_fit_packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each stage's output to Parquet for the next to read."""
    return stages.run_stages(spark, sf_dir, STAGES)


if __name__ == "__main__":
    cli.main(jobs={"run": run})
