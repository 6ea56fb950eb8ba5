"""From raw documents to training text, in stages that each read what the last one wrote.

1. quality rules drop documents whose form is unusual for their language and source;
2. line dedup removes boilerplate lines that many sites share;
3. SimHash near-dedup keeps one document of each group of near copies;
4. decontamination removes benchmark passages;
5. tokenization encodes the texts, and decodes them again as a check on the ids.

A stage takes the session, the documents that the last stage kept and the folder
of the stored tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridestar.llm import decontamination, line_dedup, quality_rules, simhash
from ridestar.llm.common import read, stored
from ridestar.llm.jobs import encoded

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_usual_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judged(docs).where("kept").select("document.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return line_dedup.remove_widespread_lines(docs).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.remove_passages(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Id, token ids and decoded text of each document."""
    return encoded(spark, docs).select("document.doc_id", "ids", "decoded")


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_usual_documents),
    ("line dedup", remove_boilerplate),
    ("near-dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, applied to ``documents``; returns what the last one returns."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
