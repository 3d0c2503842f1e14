"""Test that row deduplication and library duplicate removal shuffle the read sequences only once."""

import re

from exospark.operators.alignments import deduplicate_reads_by_pair, remove_duplicates
from exospark.runtime import store
from tests.builders import make_alignments, read
from tests.comparison import rows


def test_deduplication_steps_shuffle_reads_once(spark, scattered, capsys):
    reads = [
        read(name, start + 20 * mate, "ACGT", mate=mate, mapq=mapq)
        for name, start, mapq in [("best", 1, 60), ("copy", 1, 50), ("other", 5, 50)]
        for mate in (1, 2)
    ]
    deduplicated_df = remove_duplicates(
        deduplicate_reads_by_pair(store(make_alignments(spark, reads * 2)))
    )
    assert rows(deduplicated_df, "read_name", "mate") == [
        ("best", 1),
        ("best", 2),
        ("other", 1),
        ("other", 2),
    ]

    deduplicated_df.collect()
    deduplicated_df.explain("formatted")
    plan = capsys.readouterr().out
    final_plan = plan[: plan.index("== Initial Plan ==")]
    exchange_inputs = [
        plan.split(f"\n({node_id}) Exchange\n")[1].splitlines()[0]
        for node_id in re.findall(r" Exchange \((\d+)", final_plan)
    ]
    assert sum("qual#" in columns for columns in exchange_inputs) == 1
