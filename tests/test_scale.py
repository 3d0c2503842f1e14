"""Scalability tests: size limits and fallbacks, data skew, predicate pushdown and shared storage."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from exospark import runtime
from exospark.operators import evidence
from exospark.operators.genotypes import select_chromosome
from exospark.operators.ordering import number_rows
from exospark.queries.alignments import alignment_summary
from exospark.sources.fastq import read_fastq, write_fastq
from exospark.sources.stores import load_genotypes, save_genotypes
from tests.builders import (
    make_alignments,
    random_dna,
    genome,
    make_genotype_set,
    mutate,
    pairs,
    read,
)
from tests.comparison import rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(checkpoint_dir):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master="yarn",
            setCheckpointDir=checkpoint_dirs.append,
            getCheckpointDir=lambda: checkpoint_dirs and f"{checkpoint_dirs[-1]}/app",
        )
        return SimpleNamespace(
            sparkContext=context, conf={runtime.CHECKPOINT_SETTING: checkpoint_dir}
        )

    assert (
        runtime.get_shared_folder(make_cluster_session("hdfs:///scratch"))
        == "hdfs:///scratch/app"
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(make_cluster_session(None))


def test_materialize_checkpoints_to_shared_folder(spark):
    checkpoint_dir = Path(runtime.get_shared_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    materialized_df = runtime.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="More than 2 people"):
        runtime.collect_bounded(spark.range(3), 2, "people")


def test_lookup_over_row_limit_falls_back_to_shuffle_join(
    spark, monkeypatch, scattered, capsys
):
    large_df = spark.range(50).selectExpr("id", "id % 5 AS kind")
    lookup_df = spark.range(5).toDF("kind")
    assert "BroadcastHashJoin" in get_query_plan(
        large_df.join(runtime.prepare_lookup(lookup_df), "kind"), capsys
    )
    expected = number_rows(large_df, ["kind"], ["id"]).collect()

    monkeypatch.setattr(runtime, "MAX_LOOKUP_ROWS", 4)
    assert "SortMergeJoin" in get_query_plan(
        large_df.join(runtime.prepare_lookup(lookup_df), "kind"), capsys
    )
    assert number_rows(large_df, ["kind"], ["id"]).collect() == expected


def test_reads_from_few_fastq_files_are_not_broadcast(spark, tmp_path, capsys):
    write_fastq(pairs(spark, r=("A", "C")), tmp_path)
    reads = runtime.materialize(read_fastq(spark, tmp_path))
    assert "Broadcast" not in get_query_plan(
        reads.join(reads.selectExpr("seq2 AS seq1"), "seq1"), capsys
    )


@pytest.mark.parametrize(("operator", "n_joins"), [(evidence.pileup, 1)])
def test_aqe_splits_skewed_join_partitions(
    spark, configure, scattered, capsys, operator, n_joins
):
    rng = random.Random(19)
    bases = random_dna(rng, 8000)
    starts = [
        rng.randrange(7900) if i % 10 == 0 else rng.randrange(100, 200)
        for i in range(3000)
    ]
    reads = [
        read(f"r{i}", start + 1, mutate(bases[start : start + 100], 199 - start))
        for i, start in enumerate(starts)
    ]
    inputs = runtime.materialize(make_alignments(spark, reads)), genome(
        spark, chr1=bases
    )
    expected = rows(operator(*inputs))

    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    result = operator(*inputs)
    assert rows(result) == expected
    assert (
        get_query_plan(result, capsys).split("== Initial Plan ==")[0].count("skew=true")
        == n_joins
    )


def test_select_chromosome_prunes_genotype_partitions(spark, tmp_path, capsys):
    variants = [
        {"contig": contig, "dosages": "012"}
        for contig in ("chr3", "3", "chr13", "chrM", "MT")
    ]
    save_genotypes(make_genotype_set(spark, variants), tmp_path)
    chr3_df, mitochondrial_df = (
        select_chromosome(load_genotypes(spark, tmp_path), code).variants
        for code in (3, 26)
    )
    assert re.search(
        r"PartitionFilters: \[contig#\d+ IN \(chr3,3\)", get_query_plan(chr3_df, capsys)
    )
    assert (rows(chr3_df, "contig"), rows(mitochondrial_df, "contig")) == (
        [("3",), ("chr3",)],
        [("MT",), ("chrM",)],
    )
