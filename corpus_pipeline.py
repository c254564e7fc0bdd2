"""Build packed training sequences from raw documents: filter toxicity, deduplicate, mix sources, and pack.

Each stage takes `(spark, docs, data_dir)`, where `data_dir` is the directory of input tables, and processes the full
output of the previous stage. All stages but the last preserve the columns of `docs`, including any extra columns.
Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import plans
from lanewise.llm.mixing import mix_sources
from lanewise.llm.simhash import deduplicate_by_simhash
from lanewise.llm.staging import staged
from lanewise.llm.suffix_dedup import remove_repeats
from lanewise.llm.toxicity import THRESHOLD
from lanewise.session import build_session

# Rebalance by downsampling only: a second epoch would reintroduce the duplicates that were just removed.
MIXTURE = replace(plans.MIXTURE, share=0.8, max_epochs=1)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, using a model trained on the `labels` table."""
    return docs.where(
        plans.train_toxicity_model(spark, docs, data_dir).score() < THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster; null IDs sort last."""
    return deduplicate_by_simhash(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and recompute `n_chars`.

    Multi-byte characters split by a removal are also removed. Documents reduced to whitespace are dropped, and
    documents without duplicate substrings are unchanged.
    """
    cleaned_df = remove_repeats(
        docs.select("doc_id", "text", _non_text_columns_struct(docs))
    )
    has_duplicates = F.size("spans") > 0
    cleaned_df = cleaned_df.where(~has_duplicates | F.col("kept_text").rlike(r"\S"))
    columns = {name: F.col("others")[name] for name in docs.columns}
    columns["text"] = F.when(has_duplicates, F.col("kept_text")).otherwise(
        F.col("text")
    )
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_duplicates, F.length("kept_text")).otherwise(
            columns["n_chars"]
        )
    return cleaned_df.select(*(column.alias(name) for name, column in columns.items()))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample 80% of the words, matching target domain, language and source weights as closely as one epoch allows."""
    mixing_cols = [
        "doc_id",
        plans.source_domain().alias("domain"),
        "lang",
        "source",
        "text",
    ]
    return mix_sources(
        docs.select(*mixing_cols, F.struct("*").alias("document")), MIXTURE
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 4,096 tokens."""
    return plans.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared staging directory."""
    docs = plans.read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the result as Parquet."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


def _non_text_columns_struct(docs: DataFrame) -> Column:
    return F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    ).alias("others")


if __name__ == "__main__":
    main()
