"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard.

spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stationload.llm import sharding, stages
from stationload.operators.lineage import releasing_staged
from stationload.session import build_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix_sources),
    ("sharding", stages.deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging intermediate results as Parquet."""
    return stages.run_stages(spark, sf_dir, [stage_fn for _, stage_fn in STAGES])


def main() -> None:
    """Run the pipeline, write the shards and clean up the intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    with releasing_staged():
        sharded = run(build_session("corpus pipeline"), args.tables)
        sharding.write_shards(sharded, args.output)


if __name__ == "__main__":
    main()
