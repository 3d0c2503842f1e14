"""Tests that sorted per-sample writes format each line only once."""

from exospark.runtime import create_local_table
from exospark.sources.text import write_sample_lines


def test_computing_shard_boundaries_does_not_format_lines(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def format_line(number: int) -> str:
        call_count.add(1)
        return f"line {number}"

    spark.udf.register("spell", format_line, "string")
    records = create_local_table(
        spark,
        [("S1", number) for number in reversed(range(40))],
        "sample_id string, number int",
    )
    write_sample_lines(
        records, str(tmp_path / "lines"), ["number"], line="spell(number)"
    )
    shards = sorted((tmp_path / "lines/sample_id=S1").glob("part-*"))
    assert "".join(shard.read_text() for shard in shards).splitlines() == [
        f"line {number}" for number in range(40)
    ]
    assert call_count.value == 40
