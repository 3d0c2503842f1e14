"""Alignment finishing computes range partition boundaries and coverage runs once each. All reads are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
from exospark.sources import stores
from tests.builders import make_alignments, genome
from tests.comparison import rows

HEADER = "@RG\tID:lane1\tSM:S1\n@RG\tID:lane2\tSM:S1\n"


def make_sam_record(name: str, flag: int, pos: int, read_group: str = "lane1") -> str:
    alignment_fields = f"chr1\t{pos}\t60\t4M" if pos else "*\t0\t0\t*"
    return (
        f"{name}\t{flag}\t{alignment_fields}\t*\t0\t0\tACGT\tIIII"
        + f"\tRG:Z:{read_group}" * bool(read_group)
        + "\n"
    )


def test_subset_of_empty_alignments_is_empty(spark, tmp_path):
    stores.save_alignments(make_alignments(spark, []), f"{tmp_path}/all")
    stores.save_alignment_subset(
        stores.load_table(spark, f"{tmp_path}/all"), f"{tmp_path}/some"
    )
    assert rows(stores.load_alignments(spark, f"{tmp_path}/some")) == []
